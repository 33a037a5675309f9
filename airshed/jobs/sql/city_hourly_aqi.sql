-- over: flat_model
SELECT * FROM hourly
