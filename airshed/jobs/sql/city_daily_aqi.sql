-- over: flat_model
SELECT * FROM daily
