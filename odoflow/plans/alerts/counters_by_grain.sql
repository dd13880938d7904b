(
    WITH alerts AS {{timed_alerts}}
    SELECT 'quarter_hour' AS grain, * FROM {{window_counters}}
) UNION ALL (
    WITH alerts AS (
        SELECT * REPLACE (time_bucket(INTERVAL 1 HOUR, event_time) AS window_start)
        FROM {{timed_alerts}}
    )
    SELECT 'hour', * REPLACE (window_start + INTERVAL 1 HOUR AS window_end) FROM {{window_counters}}
) UNION ALL (
    WITH alerts AS (
        SELECT * REPLACE (time_bucket(INTERVAL 1 DAY, event_time) AS window_start)
        FROM {{timed_alerts}}
    )
    SELECT 'day', * REPLACE (window_start + INTERVAL 1 DAY AS window_end) FROM {{window_counters}}
)
