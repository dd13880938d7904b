-- The messages of the three topics and the two logs; `object` is a value that is a JSON object.
SELECT topic, message_id, timezone('UTC', received_at) AS received_at, value,
       CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN value END AS object
FROM (
    SELECT 'sensor_messages' AS topic, * FROM sensor_messages
    UNION ALL SELECT 'enriched_messages', * FROM enriched_messages
    UNION ALL SELECT 'alert_messages', * FROM alert_messages
    UNION ALL SELECT 'enriched_log', * FROM enriched_log
    UNION ALL SELECT 'alert_log', * FROM alert_log
)
