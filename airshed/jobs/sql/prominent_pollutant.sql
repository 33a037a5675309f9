-- over: flat_model
SELECT idx_record_ts, station, latitude, longitude, prominent_pollutant FROM scored
