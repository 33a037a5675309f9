-- over: flat_model
SELECT DISTINCT idx_record_ts, CAST(idx_record_ts AS DATE) AS measurement_date FROM cleaned
