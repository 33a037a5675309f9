-- over: flat_model
SELECT * FROM hourly ORDER BY state ASC NULLS LAST, city ASC NULLS LAST, measurement_time ASC NULLS LAST, country ASC NULLS LAST
