-- over: flat_model
SELECT DISTINCT state FROM locations ORDER BY state ASC NULLS LAST
