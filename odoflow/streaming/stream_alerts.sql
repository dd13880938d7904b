SELECT event_id, date_trunc('millisecond', event_time) AS event_time, car_id, speed, rpm, gear,
       brand_name, model_name, color_name, expected_gear
FROM {{enriched_events}}
WHERE is_alert
