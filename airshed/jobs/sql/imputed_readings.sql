-- over: flat_model
SELECT * FROM imputed
