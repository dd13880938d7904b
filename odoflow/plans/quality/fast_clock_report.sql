SELECT car_id, count(*) AS n_readings,
       count(*) FILTER (event_time > received_at + INTERVAL 1 MINUTE) AS n_ahead,
       max(epoch_us(event_time) - epoch_us(received_at)) / 1e6 AS maximum_lead_seconds,
       max(received_at) FILTER (event_time > received_at + INTERVAL 1 MINUTE) AS last_ahead_at
FROM {{utc_readings}}
WHERE car_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY car_id
HAVING n_ahead > 0
