WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT message_id, car_id, received_at,
           row_number() OVER (PARTITION BY car_id ORDER BY received_at, message_id) AS place
    FROM {{alert_events}}
    WHERE car_id IS NOT NULL
), notified(car_id, place, received_at, n_suppressed) AS (
    SELECT car_id, place, received_at, 0::BIGINT FROM alerts WHERE place = 1
    UNION ALL
    SELECT n.car_id, min(a.place), min(a.received_at), min(a.place) - n.place - 1
    FROM notified n
    JOIN alerts a ON a.car_id = n.car_id AND a.received_at >= n.received_at + INTERVAL 15 MINUTE
    GROUP BY n.car_id, n.place
)
SELECT message_id, car_id, received_at, n_suppressed
FROM notified JOIN alerts USING (car_id, place, received_at)
