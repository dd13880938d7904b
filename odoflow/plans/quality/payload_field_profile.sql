SELECT topic, name AS field_name,
       CASE WHEN regexp_full_match(token, '-?\d+') THEN 'integer'
            WHEN json_type(token) = 'DOUBLE' THEN 'decimal'
            WHEN json_type(token) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(token)) END AS json_type,
       count(*) AS n_messages,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {{payload_fields}}
WHERE topic IN ('sensor_messages', 'enriched_messages', 'alert_messages')
GROUP BY ALL
