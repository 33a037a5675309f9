-- over: flat_model
SELECT idx_record_ts, station, latitude, longitude, criteria FROM scored
