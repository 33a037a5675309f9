-- over: flat_model
SELECT r.request_id, h.measurement_time, h.country, h.state, h.city, h.prominent_pollutant, h.aqi FROM hourly h JOIN requests r ON r.kind = 'city_hour' AND h.city = r.city AND h.measurement_time = r.selected_hour
