-- over: flat_model
SELECT * FROM wide
