WITH legs AS (
    SELECT *, coalesce(event_time <= previous_time + INTERVAL 5 MINUTE, false) AS continues,
           (speed + previous_speed) / 2 * (epoch_us(event_time) - epoch_us(previous_time)) / 3.6e9
               AS km
    FROM {{speed_points}}
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY car_id ORDER BY event_time) AS trip
    FROM legs
)
SELECT car_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS n_points,
       max(speed) AS maximum_speed, coalesce(sum(km) FILTER (continues), 0) AS distance_km
FROM numbered
GROUP BY car_id, trip
