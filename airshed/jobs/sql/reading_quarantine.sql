-- over: flat_model
SELECT DISTINCT f.source_file, f.row_no, f.station, f.pollutant_id, f.pollutant_avg, w.source_file IS NOT NULL AS in_winner FROM feed_records f LEFT JOIN winners w USING (source_file) WHERE f.pollutant_avg IS NOT NULL AND f.pollutant_avg != 'NA' AND NOT regexp_full_match(f.pollutant_avg, '[+-]?[0-9]+(\.[0-9]+)?')
