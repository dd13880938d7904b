SELECT received_at::DATE AS received_date, count(*) AS n_messages, count(object) AS n_decoded,
       count(c.car_id) AS n_enriched,
       count(c.car_id) FILTER (is_alert) AS n_alerts,
       count(c.car_id) FILTER (is_alert AND event_time IS NOT NULL) AS n_counted
FROM {{sensor_events}} e LEFT JOIN {{named_cars}} c ON c.car_id = e.car_id
GROUP BY ALL
