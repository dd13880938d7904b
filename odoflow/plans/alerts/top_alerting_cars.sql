SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, car_id))::INTEGER
           AS place,
       car_id, count(*) AS n_alerts,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM {{timed_alerts}}
WHERE car_id IS NOT NULL
GROUP BY hour_start, car_id
QUALIFY place <= 5
