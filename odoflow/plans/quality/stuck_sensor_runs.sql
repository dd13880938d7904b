WITH points AS (
    SELECT car_id, event_time, speed, rpm
    FROM {{utc_readings}}
    WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed IS NOT NULL AND rpm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id, event_time ORDER BY speed DESC, rpm DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY car_id, speed, rpm ORDER BY event_time) AS run_no
    FROM points
)
SELECT car_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS n_points,
       speed, rpm
FROM numbered
GROUP BY car_id, speed, rpm, run_no
HAVING count(*) >= 5 AND speed > 0
