-- The decoded sensor topic, judged by the gear that the speed calls for.
SELECT * REPLACE (
    round(speed / 30) AS expected_gear,
    gear <> round(speed / 30) AS gear_rule,
    coalesce(speed_rule OR rpm_rule OR gear <> round(speed / 30), false) AS is_alert
)
FROM {{decoded_messages}}
WHERE topic = 'sensor_messages'
