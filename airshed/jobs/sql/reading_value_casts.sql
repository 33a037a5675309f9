-- over: flat_model
SELECT DISTINCT latitude, longitude, CAST(latitude AS DECIMAL(12,7)) AS lat_12_7, CAST(longitude AS DECIMAL(12,7)) AS lon_12_7, CAST(latitude AS DECIMAL(10,7)) AS lat_10_7, CAST(longitude AS DECIMAL(10,7)) AS lon_10_7, CAST(CAST(latitude AS DECIMAL(10,7)) AS DOUBLE) AS lat_double, CAST(CAST(longitude AS DECIMAL(10,7)) AS DOUBLE) AS lon_double FROM feed_records
