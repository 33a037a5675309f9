-- over: flat_model
SELECT * FROM star
