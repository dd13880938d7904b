SELECT model_id, gear, n AS n_readings,
       CASE WHEN n >= 30 AND n_speeds >= 3 THEN xy / xx END AS slope,
       mean_rpm - slope * mean_speed AS intercept,
       CASE WHEN slope IS NOT NULL THEN sqrt(determinant / xx) / n END AS rmse
FROM {{gear_moments}}
