-- over: flat_model
SELECT * FROM means
