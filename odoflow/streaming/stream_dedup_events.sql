SELECT event_id, event_time, car_id, speed, rpm, gear, received_at
FROM {{utc_readings}}
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, event_time NULLS LAST, car_id NULLS LAST,
             speed NULLS LAST, rpm NULLS LAST, gear NULLS LAST
) = 1
