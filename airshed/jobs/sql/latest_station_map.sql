-- over: flat_model
SELECT CAST(l.latitude AS DOUBLE) AS latitude, CAST(l.longitude AS DOUBLE) AS longitude, f.aqi, CASE WHEN f.aqi <= 50 THEN '#00B150' WHEN f.aqi <= 100 THEN '#96CD5D' WHEN f.aqi <= 150 THEN '#FFFF00' WHEN f.aqi <= 200 THEN '#FFBF00' WHEN f.aqi <= 250 THEN '#FF0000' WHEN f.aqi <= 400 THEN '#771A83' ELSE '#96CD5D' END AS color FROM fact f JOIN locations l ON l.latitude IS NOT DISTINCT FROM f.f_lat AND l.longitude IS NOT DISTINCT FROM f.f_lon WHERE f.idx_record_ts = (SELECT max(idx_record_ts) FROM wide)
