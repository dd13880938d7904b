WITH points AS (
    SELECT car_id, event_time, max(speed) AS own_speed, max(rpm) AS own_rpm, max(gear) AS own_gear
    FROM {{utc_readings}}
    WHERE car_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT car_id, event_time,
       last_value(own_speed IGNORE NULLS) OVER recent AS speed,
       last_value(own_rpm IGNORE NULLS) OVER recent AS rpm,
       last_value(own_gear IGNORE NULLS) OVER recent AS gear,
       (list_count([speed, rpm, gear]) - list_count([own_speed, own_rpm, own_gear]))::INTEGER
           AS n_filled
FROM points
WINDOW recent AS (
    PARTITION BY car_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW
)
