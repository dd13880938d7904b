SELECT event_id, event_time, car_id, speed, rpm, gear, driver_id, model_id, color_id,
       brand_name, model_name, color_name, expected_gear, event_time::DATE AS event_date
FROM {{utc_readings}} JOIN {{named_cars}} USING (car_id)
