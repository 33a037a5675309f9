-- over: flat_model
SELECT DISTINCT pollutant_avg, CASE WHEN pollutant_avg IS NULL OR pollutant_avg = 'NA' THEN 0 ELSE CAST(round(CAST(pollutant_avg AS DECIMAL(38,10))) AS BIGINT) END AS value FROM feed_records WHERE pollutant_avg IS NULL OR pollutant_avg = 'NA' OR regexp_full_match(pollutant_avg, '[+-]?[0-9]+(\.[0-9]+)?')
