-- over: flat_model
SELECT r.request_id, CAST(hour(s.measurement_time) AS INT) AS hour, s.state, s.city, s.station, CAST(s.latitude AS DECIMAL(10,7)) AS latitude, CAST(s.longitude AS DECIMAL(10,7)) AS longitude, s.pm25_avg, s.pm10_avg, s.so2_avg, s.no2_avg, s.nh3_avg, s.co_avg, s.o3_avg, s.prominent_pollutant, s.aqi FROM star s JOIN requests r ON r.kind = 'station_day' AND s.state = r.state AND s.city = r.city AND s.station = r.station AND CAST(s.measurement_time AS DATE) = r.selected_date
