WITH alerts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           c.color_name, speed, gear, rpm
    FROM {{sensor_events}} JOIN {{named_cars}} c USING (car_id)
    WHERE is_alert
)
SELECT * FROM {{window_counters}} ORDER BY window_start
