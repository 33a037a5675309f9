-- over: flat_model
SELECT DISTINCT CAST(idx_record_ts AS DATE) AS measurement_date FROM wide ORDER BY 1 DESC
