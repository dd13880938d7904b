SELECT event_id, date_trunc('millisecond', event_time) AS event_time, car_id, speed, rpm, gear,
       driver_id, model_id, color_id, c.brand_name, c.model_name, c.color_name, expected_gear
FROM {{sensor_events}} JOIN {{named_cars}} c USING (car_id)
