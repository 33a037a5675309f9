-- over: flat_model
SELECT idx_record_ts, station, latitude, longitude, CAST(CASE WHEN criteria > 2 THEN max_value ELSE 0 END AS BIGINT) AS aqi FROM scored
