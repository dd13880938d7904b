SELECT event_id, event_time, car_id, speed, rpm, gear, driver_id, model_id, color_id,
       brand_name, model_name, color_name, expected_gear
FROM {{utc_readings}}
ANTI JOIN {{named_cars}} USING (car_id)
JOIN {{named_changed_cars}} USING (car_id)
