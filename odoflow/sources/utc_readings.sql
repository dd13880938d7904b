-- The archive of readings with times in UTC, and the outcome of each alert rule.
SELECT event_id, timezone('UTC', event_time) AS event_time, car_id, speed, rpm, gear,
       timezone('UTC', received_at) AS received_at,
       round(speed / 30) AS expected_gear,
       speed > 120 AS speed_rule,
       gear <> expected_gear AS gear_rule,
       rpm > 6000 AS rpm_rule,
       coalesce(speed_rule OR gear_rule OR rpm_rule, false) AS is_alert
FROM sensor_readings
