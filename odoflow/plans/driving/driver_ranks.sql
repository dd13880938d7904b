-- The scorecard of a relation `driven` that the including statement defines.
SELECT driver_id, count(DISTINCT car_id) AS n_cars, count(*) AS n_readings,
       count(*) FILTER (speed_rule) AS n_speed,
       count(*) FILTER (rpm_rule) AS n_rpm,
       count(*) FILTER (gear_rule) AS n_gear,
       count(*) FILTER (is_alert) AS n_alerts,
       n_alerts / n_readings AS alert_rate,
       rank() OVER (ORDER BY alert_rate DESC) AS fleet_rank
FROM driven
WHERE driver_id IS NOT NULL
GROUP BY driver_id
