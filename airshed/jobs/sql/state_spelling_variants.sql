-- over: flat_model
SELECT s.normal_state, s.n_spellings, coalesce(p.n_station_hours, 0) AS n_station_hours FROM (SELECT replace(state, '_', ' ') AS normal_state, count(DISTINCT state) AS n_spellings FROM cleaned WHERE state IS NOT NULL GROUP BY 1 HAVING count(DISTINCT state) >= 2) s LEFT JOIN (SELECT replace(state, '_', ' ') AS normal_state, count(*) AS n_station_hours FROM pivoted WHERE state != replace(state, '_', ' ') GROUP BY 1) p USING (normal_state)
