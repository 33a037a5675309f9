-- over: flat_model
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY measurement_date ORDER BY aqi DESC, state ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS INT) AS rank FROM daily) WHERE rank <= 10
