WITH points AS (
    SELECT car_id, model_id, event_time, gear, rpm
    FROM {{utc_readings}} JOIN cars USING (car_id)
    WHERE event_time IS NOT NULL AND gear BETWEEN 0 AND 6 AND rpm BETWEEN 0 AND 7999
    QUALIFY row_number() OVER (PARTITION BY car_id, event_time ORDER BY gear DESC, rpm DESC) = 1
), steps AS (
    SELECT *, lead(gear) OVER by_time AS to_gear, lead(event_time) OVER by_time AS next_time
    FROM points
    WINDOW by_time AS (PARTITION BY car_id ORDER BY event_time)
)
SELECT model_id, gear AS from_gear, to_gear, count(*) AS n_shifts,
       count(DISTINCT car_id) AS n_cars, avg(rpm) AS mean_rpm_before
FROM steps
WHERE to_gear <> gear AND next_time <= event_time + INTERVAL 60 SECOND
GROUP BY ALL
