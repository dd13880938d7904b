SELECT car_id, event_time::DATE AS event_date, count(*) AS n_readings,
       count(*) FILTER (is_alert) AS n_alerts, avg(speed) AS mean_speed,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm, max(received_at::DATE) AS last_load
FROM {{utc_readings}}
WHERE car_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
