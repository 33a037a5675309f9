-- over: flat_model
SELECT DISTINCT last_update, CASE WHEN regexp_full_match(last_update, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN try_strptime(last_update, '%d-%m-%Y %H:%M:%S') END AS parsed FROM feed_records
