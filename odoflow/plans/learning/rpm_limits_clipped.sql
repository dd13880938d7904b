WITH RECURSIVE passes(model_id, n_readings, n_rounds, kept) AS (
    SELECT model_id, count(*), 0, list(rpm::HUGEINT)
    FROM sensor_readings JOIN cars USING (car_id)
    WHERE rpm IS NOT NULL AND model_id IS NOT NULL
    GROUP BY model_id
    UNION ALL
    SELECT model_id, n_readings, n_rounds + 1,
           list_filter(kept, lambda x: (n * x - total) * (n * x - total) <= 9 * spread) AS rest
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS total,
               n * list_sum(list_transform(kept, lambda x: x * x)) - total * total AS spread
        FROM passes
    )
    WHERE len(rest) < n
)
SELECT model_id, n_readings, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean_rpm,
       list_avg(kept) + 3 * list_stddev_pop(kept) AS rpm_limit
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY model_id)
