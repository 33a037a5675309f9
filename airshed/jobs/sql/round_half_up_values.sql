-- over: flat_model
SELECT measurement_time, country, state, city, CAST(round(pm25_avg) AS BIGINT) AS pm25_r, CAST(round(pm10_avg) AS BIGINT) AS pm10_r, CAST(round(so2_avg) AS BIGINT) AS so2_r, CAST(round(no2_avg) AS BIGINT) AS no2_r, CAST(round(nh3_avg) AS BIGINT) AS nh3_r, CAST(round(co_avg) AS BIGINT) AS co_r, CAST(round(o3_avg) AS BIGINT) AS o3_r FROM means
