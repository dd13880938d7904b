WITH alerts AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
    FROM {{utc_readings}} JOIN {{named_cars}} USING (car_id)
    WHERE is_alert
)
SELECT * FROM {{window_counters}} ORDER BY window_start
