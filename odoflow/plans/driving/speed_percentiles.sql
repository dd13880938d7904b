WITH hours AS (
    SELECT model_id, hour(event_time)::INTEGER AS hour_of_day, count(*) AS n_readings,
           list(speed ORDER BY speed) AS speeds, avg(speed_rule::INTEGER) AS speeding_share
    FROM {{utc_readings}} JOIN cars USING (car_id)
    WHERE event_time IS NOT NULL AND speed BETWEEN 0 AND 199
    GROUP BY ALL
)
SELECT model_id, hour_of_day, n_readings,
       speeds[(50 * n_readings + 99) // 100] AS speed_p50,
       speeds[(85 * n_readings + 99) // 100] AS speed_p85,
       speeds[(99 * n_readings + 99) // 100] AS speed_p99,
       speeding_share
FROM hours
