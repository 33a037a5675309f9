-- over: flat_model
SELECT DISTINCT idx_record_ts, year(idx_record_ts) AS year, month(idx_record_ts) AS month, quarter(idx_record_ts) AS quarter, day(idx_record_ts) AS day, hour(idx_record_ts) AS hour, hour(idx_record_ts) + 1 AS aqi_hour FROM cleaned
