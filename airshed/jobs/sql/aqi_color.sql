-- over: flat_model
SELECT DISTINCT aqi, CASE WHEN aqi <= 50 THEN '#00B150' WHEN aqi <= 100 THEN '#96CD5D' WHEN aqi <= 150 THEN '#FFFF00' WHEN aqi <= 200 THEN '#FFBF00' WHEN aqi <= 250 THEN '#FF0000' WHEN aqi <= 400 THEN '#771A83' ELSE '#96CD5D' END AS color FROM fact
