-- over: flat_model
SELECT pollutant_id, count(*) AS n_readings, count(DISTINCT (country, state, city, station)) AS n_stations FROM cleaned WHERE pollutant_id IS NULL OR pollutant_id NOT IN ('PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE') GROUP BY pollutant_id
