-- Common definitions over feed_records and dashboard_requests (DuckDB).
WITH first_rows AS (
  SELECT DISTINCT source_file, modified_at,
         CASE WHEN regexp_full_match(last_update,
                   '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(last_update, '%d-%m-%Y %H:%M:%S') END AS idx_record_ts
  FROM feed_records WHERE row_no = 0
), winners AS (
  SELECT source_file, idx_record_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY idx_record_ts
                                 ORDER BY modified_at DESC, source_file DESC) AS rk
    FROM first_rows WHERE idx_record_ts IS NOT NULL) WHERE rk = 1
), cleaned AS (
  SELECT w.idx_record_ts, f.country, f.state, f.city, f.station,
         CAST(f.latitude AS DECIMAL(12,7)) AS latitude, CAST(f.longitude AS DECIMAL(12,7)) AS longitude,
         f.pollutant_id, f.pollutant_max, f.pollutant_min, f.pollutant_avg,
         f.source_file AS _stg_file_name, f.modified_at AS _stg_file_load_ts
  FROM feed_records f JOIN winners w USING (source_file)
), pivoted AS (
  SELECT idx_record_ts, country, state, city, station, latitude, longitude,
         max(CASE WHEN pollutant_id = 'PM10' THEN pollutant_avg END) AS pm10_avg,
         max(CASE WHEN pollutant_id = 'PM2.5' THEN pollutant_avg END) AS pm25_avg,
         max(CASE WHEN pollutant_id = 'SO2' THEN pollutant_avg END) AS so2_avg,
         max(CASE WHEN pollutant_id = 'NH3' THEN pollutant_avg END) AS nh3_avg,
         max(CASE WHEN pollutant_id = 'NO2' THEN pollutant_avg END) AS no2_avg,
         max(CASE WHEN pollutant_id = 'CO' THEN pollutant_avg END) AS co_avg,
         max(CASE WHEN pollutant_id = 'OZONE' THEN pollutant_avg END) AS o3_avg
  FROM cleaned GROUP BY idx_record_ts, country, state, city, station, latitude, longitude
), imputed AS (
  SELECT idx_record_ts, country, state, city, station, latitude, longitude,
         CASE WHEN pm10_avg IS NULL OR pm10_avg = 'NA' THEN 0 ELSE CAST(round(CAST(pm10_avg AS DECIMAL(38,10))) AS BIGINT) END AS pm10_avg,
         CASE WHEN pm25_avg IS NULL OR pm25_avg = 'NA' THEN 0 ELSE CAST(round(CAST(pm25_avg AS DECIMAL(38,10))) AS BIGINT) END AS pm25_avg,
         CASE WHEN so2_avg IS NULL OR so2_avg = 'NA' THEN 0 ELSE CAST(round(CAST(so2_avg AS DECIMAL(38,10))) AS BIGINT) END AS so2_avg,
         CASE WHEN nh3_avg IS NULL OR nh3_avg = 'NA' THEN 0 ELSE CAST(round(CAST(nh3_avg AS DECIMAL(38,10))) AS BIGINT) END AS nh3_avg,
         CASE WHEN no2_avg IS NULL OR no2_avg = 'NA' THEN 0 ELSE CAST(round(CAST(no2_avg AS DECIMAL(38,10))) AS BIGINT) END AS no2_avg,
         CASE WHEN co_avg IS NULL OR co_avg = 'NA' THEN 0 ELSE CAST(round(CAST(co_avg AS DECIMAL(38,10))) AS BIGINT) END AS co_avg,
         CASE WHEN o3_avg IS NULL OR o3_avg = 'NA' THEN 0 ELSE CAST(round(CAST(o3_avg AS DECIMAL(38,10))) AS BIGINT) END AS o3_avg
  FROM pivoted
), wide AS (
  SELECT idx_record_ts, country, replace(state, '_', ' ') AS state, city, station, latitude, longitude,
         pm10_avg, pm25_avg, so2_avg, nh3_avg, no2_avg, co_avg, o3_avg
  FROM imputed
), scored AS (
  SELECT *,
         CASE greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
           WHEN pm25_avg THEN 'PM25' WHEN pm10_avg THEN 'PM10' WHEN so2_avg THEN 'SO2'
           WHEN no2_avg THEN 'NO2' WHEN nh3_avg THEN 'NH3' WHEN co_avg THEN 'CO' ELSE 'O3' END
           AS prominent_pollutant,
         CAST((CASE WHEN pm25_avg > 0 OR pm10_avg > 0 THEN 1 ELSE 0 END)
              + least(2, CAST(so2_avg != 0 AS INT) + CAST(no2_avg != 0 AS INT) + CAST(nh3_avg != 0 AS INT)
                         + CAST(co_avg != 0 AS INT) + CAST(o3_avg != 0 AS INT)) AS INT) AS criteria,
         greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg) AS max_value
  FROM wide
), fact AS (
  SELECT idx_record_ts, latitude AS f_lat, longitude AS f_lon,
         pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg, prominent_pollutant,
         CASE WHEN criteria > 2 THEN max_value ELSE 0 END AS aqi
  FROM scored
), locations AS (
  SELECT DISTINCT latitude, longitude, country, state, city, station FROM wide
), star AS (
  SELECT f.idx_record_ts AS measurement_time, l.latitude, l.longitude, l.country, l.state, l.city,
         l.station, f.pm25_avg, f.pm10_avg, f.so2_avg, f.no2_avg, f.nh3_avg, f.co_avg, f.o3_avg,
         f.prominent_pollutant, f.aqi
  FROM fact f JOIN locations l
    ON l.latitude IS NOT DISTINCT FROM f.f_lat AND l.longitude IS NOT DISTINCT FROM f.f_lon
), hour_sums AS (
  SELECT measurement_time, country, state, city, count(*) AS n,
         CAST(sum(pm25_avg) AS HUGEINT) AS s_pm25, CAST(sum(pm10_avg) AS HUGEINT) AS s_pm10,
         CAST(sum(so2_avg) AS HUGEINT) AS s_so2, CAST(sum(no2_avg) AS HUGEINT) AS s_no2,
         CAST(sum(nh3_avg) AS HUGEINT) AS s_nh3, CAST(sum(co_avg) AS HUGEINT) AS s_co,
         CAST(sum(o3_avg) AS HUGEINT) AS s_o3
  FROM star GROUP BY measurement_time, country, state, city
), means AS (
  -- exact half-up rounding of sum / n at six places, in integer arithmetic
  SELECT measurement_time, country, state, city,
         CAST(CAST(sign(s_pm25) * ((2 * abs(s_pm25) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS pm25_avg,
         CAST(CAST(sign(s_pm10) * ((2 * abs(s_pm10) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS pm10_avg,
         CAST(CAST(sign(s_so2) * ((2 * abs(s_so2) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS so2_avg,
         CAST(CAST(sign(s_no2) * ((2 * abs(s_no2) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS no2_avg,
         CAST(CAST(sign(s_nh3) * ((2 * abs(s_nh3) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS nh3_avg,
         CAST(CAST(sign(s_co) * ((2 * abs(s_co) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS co_avg,
         CAST(CAST(sign(s_o3) * ((2 * abs(s_o3) * 1000000 + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(16,6)) AS o3_avg
  FROM hour_sums
), hour_rounded AS (
  SELECT *, round(pm25_avg) AS r25, round(pm10_avg) AS r10, round(so2_avg) AS rso2,
         round(no2_avg) AS rno2, round(nh3_avg) AS rnh3, round(co_avg) AS rco, round(o3_avg) AS ro3
  FROM means
), hourly AS (
  SELECT measurement_time, country, state, city,
         pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg,
         CASE greatest(r25, r10, rso2, rno2, rnh3, rco, ro3)
           WHEN r25 THEN 'PM25' WHEN r10 THEN 'PM10' WHEN rso2 THEN 'SO2' WHEN rno2 THEN 'NO2'
           WHEN rnh3 THEN 'NH3' WHEN rco THEN 'CO' ELSE 'O3' END AS prominent_pollutant,
         CAST(CASE WHEN (CASE WHEN r25 > 0 OR r10 > 0 THEN 1 ELSE 0 END)
                        + least(2, CAST(rso2 != 0 AS INT) + CAST(rno2 != 0 AS INT) + CAST(rnh3 != 0 AS INT)
                                   + CAST(rco != 0 AS INT) + CAST(ro3 != 0 AS INT)) > 2
                   THEN greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
                   ELSE 0 END AS DECIMAL(16,6)) AS aqi
  FROM hour_rounded
), day_sums AS (
  SELECT CAST(measurement_time AS DATE) AS measurement_date, country, state, city, count(*) AS n,
         sum(CAST(pm25_avg * 1000000 AS HUGEINT)) AS s_pm25, sum(CAST(pm10_avg * 1000000 AS HUGEINT)) AS s_pm10,
         sum(CAST(so2_avg * 1000000 AS HUGEINT)) AS s_so2, sum(CAST(no2_avg * 1000000 AS HUGEINT)) AS s_no2,
         sum(CAST(nh3_avg * 1000000 AS HUGEINT)) AS s_nh3, sum(CAST(co_avg * 1000000 AS HUGEINT)) AS s_co,
         sum(CAST(o3_avg * 1000000 AS HUGEINT)) AS s_o3
  FROM hourly GROUP BY 1, 2, 3, 4
), day_means AS (
  -- exact half-up rounding of (sum of micro-units) / (n * 10^6) to a whole number
  SELECT measurement_date, country, state, city,
         CAST(sign(s_pm25) * ((2 * abs(s_pm25) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS pm25_avg,
         CAST(sign(s_pm10) * ((2 * abs(s_pm10) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS pm10_avg,
         CAST(sign(s_so2) * ((2 * abs(s_so2) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS so2_avg,
         CAST(sign(s_no2) * ((2 * abs(s_no2) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS no2_avg,
         CAST(sign(s_nh3) * ((2 * abs(s_nh3) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS nh3_avg,
         CAST(sign(s_co) * ((2 * abs(s_co) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS co_avg,
         CAST(sign(s_o3) * ((2 * abs(s_o3) + n * 1000000) // (2 * n * 1000000)) AS BIGINT) AS o3_avg
  FROM day_sums
), daily AS (
  SELECT *,
         CASE greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
           WHEN pm25_avg THEN 'PM25' WHEN pm10_avg THEN 'PM10' WHEN so2_avg THEN 'SO2'
           WHEN no2_avg THEN 'NO2' WHEN nh3_avg THEN 'NH3' WHEN co_avg THEN 'CO' ELSE 'O3' END
           AS prominent_pollutant,
         CAST(CASE WHEN (CASE WHEN pm25_avg > 0 OR pm10_avg > 0 THEN 1 ELSE 0 END)
                        + least(2, CAST(so2_avg != 0 AS INT) + CAST(no2_avg != 0 AS INT) + CAST(nh3_avg != 0 AS INT)
                                   + CAST(co_avg != 0 AS INT) + CAST(o3_avg != 0 AS INT)) > 2
                   THEN greatest(pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg)
                   ELSE 0 END AS BIGINT) AS aqi
  FROM day_means
), requests AS (
  SELECT DISTINCT * FROM dashboard_requests
)
