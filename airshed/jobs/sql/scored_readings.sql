-- over: flat_model
SELECT idx_record_ts AS measurement_time, year(idx_record_ts) AS aqi_year, month(idx_record_ts) AS aqi_month, quarter(idx_record_ts) AS aqi_quarter, day(idx_record_ts) AS aqi_day, hour(idx_record_ts) + 1 AS aqi_hour, country, state, city, station, latitude, longitude, pm10_avg, pm25_avg, so2_avg, nh3_avg, no2_avg, co_avg, o3_avg, prominent_pollutant, CAST(CASE WHEN criteria > 2 THEN max_value ELSE 0 END AS BIGINT) AS aqi FROM scored
