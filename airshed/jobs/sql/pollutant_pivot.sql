-- over: flat_model
SELECT * FROM pivoted
