WITH alerts AS (
    SELECT * FROM {{alert_events}}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
        OR event_id IS NULL
)
SELECT * FROM {{window_counters}}
