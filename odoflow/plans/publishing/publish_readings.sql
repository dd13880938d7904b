SELECT car_id, event_id, event_time::VARCHAR AS event_time_text, speed, rpm, gear
FROM {{utc_readings}}
