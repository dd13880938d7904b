-- Per model and gear: the means, and the covariances of speed and rpm times n squared, exactly.
SELECT model_id, gear, count(*) AS n, count(DISTINCT speed) AS n_speeds,
       avg(speed) AS mean_speed, avg(rpm) AS mean_rpm,
       n * sum(speed * speed) - sum(speed) * sum(speed) AS xx,
       n * sum(speed * rpm) - sum(speed) * sum(rpm) AS xy,
       n * sum(rpm * rpm) - sum(rpm) * sum(rpm) AS yy,
       xx * yy - xy * xy AS determinant
FROM {{engine_readings}}
GROUP BY model_id, gear
