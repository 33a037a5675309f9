-- over: flat_model
SELECT r.request_id, s.idx_record_ts, s.station, s.latitude, s.longitude, s.prominent_pollutant, CAST(CASE WHEN s.criteria > 2 THEN s.max_value ELSE 0 END AS BIGINT) AS aqi FROM scored s JOIN requests r ON r.kind = 'station_hour' AND s.country = 'India' AND s.state = r.state AND s.city = r.city AND s.station = r.station AND s.idx_record_ts = r.selected_hour
