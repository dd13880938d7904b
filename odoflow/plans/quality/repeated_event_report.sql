SELECT event_id, count(*) AS n_rows,
       count(DISTINCT (event_time, car_id, speed, rpm, gear)) AS n_variants,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {{utc_readings}}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
