WITH times AS (
    SELECT DISTINCT car_id, event_time FROM {{utc_readings}}
    WHERE car_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT car_id, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS back_at
FROM times
QUALIFY coalesce(back_at, max(event_time) OVER ()) > last_seen + INTERVAL 24 HOUR
