-- Each car's greatest plausible speed per instant, beside the point before it.
SELECT car_id, event_time, max(speed) AS speed,
       lag(event_time) OVER by_time AS previous_time,
       lag(max(speed)) OVER by_time AS previous_speed
FROM {{utc_readings}}
WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 199
GROUP BY car_id, event_time
WINDOW by_time AS (PARTITION BY car_id ORDER BY event_time)
