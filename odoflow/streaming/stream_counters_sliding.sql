WITH alerts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10]))
               AS window_start,
           color_name, speed, gear, rpm
    FROM {{timed_alerts}}
)
SELECT * FROM {{window_counters}} ORDER BY window_start
