SELECT message_id, car_id, event_time,
       count(*) OVER recent AS n_recent, max(speed) OVER recent AS recent_maximum_speed
FROM {{timed_alerts}}
WHERE car_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY car_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW
)
