SELECT event_id, event_time, r.car_id, speed, rpm, gear, driver_id, c.model_id, c.color_id,
       car_brand AS brand_name, car_model AS model_name, color_name, expected_gear,
       m.model_id IS NOT NULL AND k.color_id IS NOT NULL AS is_matched
FROM {{utc_readings}} r
LEFT JOIN cars c ON c.car_id = r.car_id
LEFT JOIN car_models m ON m.model_id = c.model_id
LEFT JOIN car_colors k ON k.color_id = c.color_id
