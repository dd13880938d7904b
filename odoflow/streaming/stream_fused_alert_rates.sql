SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, c.brand_name,
       count(*) AS n_events, count(*) FILTER (is_alert) AS n_alerts,
       n_alerts / n_events AS alert_rate
FROM {{sensor_events}} JOIN {{named_cars}} c USING (car_id)
WHERE event_time IS NOT NULL
GROUP BY 1, 2
