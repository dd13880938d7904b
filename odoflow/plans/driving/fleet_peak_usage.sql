WITH trips AS MATERIALIZED {{car_trips}},
starts AS (
    SELECT a.car_id, a.trip_start, count(*) AS under_way
    FROM trips a JOIN trips b ON a.trip_start BETWEEN b.trip_start AND b.trip_end
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 HOUR, trip_start) AS hour_start, count(*) AS n_started,
       max(under_way) AS peak_trips,
       first(trip_start ORDER BY under_way DESC, trip_start) AS peak_time
FROM starts
GROUP BY hour_start
