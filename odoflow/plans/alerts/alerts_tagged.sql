SELECT event_id, event_time, car_id, speed, rpm, gear, expected_gear,
       speed_rule, gear_rule, rpm_rule
FROM {{utc_readings}}
WHERE is_alert
