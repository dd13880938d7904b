SELECT allowance_minutes, count(event_time) AS n_late,
       count(event_time) / nullif((SELECT count(event_time) FROM sensor_readings), 0) AS late_share,
       count(DISTINCT car_id) AS n_cars,
       count(DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time)) AS n_windows
FROM unnest([0, 1, 5, 15, 60, 360, 1440]) a(allowance_minutes)
LEFT JOIN {{utc_readings}} ON received_at > event_time + to_minutes(allowance_minutes)
GROUP BY allowance_minutes
