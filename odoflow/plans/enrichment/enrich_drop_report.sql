SELECT r.car_id,
       CASE WHEN r.car_id IS NULL THEN 'no_car_id'
            WHEN c.car_id IS NULL THEN 'unknown_car'
            WHEN m.model_id IS NULL THEN 'unknown_model'
            ELSE 'unknown_color' END AS reason,
       count(*) AS n_readings, count(*) FILTER (is_alert) AS n_alerts,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM {{utc_readings}} r
LEFT JOIN cars c ON c.car_id = r.car_id
LEFT JOIN car_models m ON m.model_id = c.model_id
LEFT JOIN car_colors k ON k.color_id = c.color_id
WHERE m.model_id IS NULL OR k.color_id IS NULL
GROUP BY ALL
