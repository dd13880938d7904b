-- Each different event with how often it is due and found in the two logs.
WITH events AS (
    SELECT event_id, time_bucket(INTERVAL 1 MILLISECOND, event_time) AS event_time,
           car_id, speed, rpm, gear, round(speed / 30) AS expected_gear,
           count(*) FILTER (topic = 'sensor_messages') AS n_sent,
           count(*) FILTER (topic = 'enriched_log') AS n_enriched,
           count(*) FILTER (topic = 'alert_log') AS n_alerts
    FROM {{decoded_messages}}
    WHERE topic IN ('sensor_messages', 'enriched_log', 'alert_log')
    GROUP BY ALL
), described AS (
    SELECT *, CASE WHEN model_name IS NULL THEN 0 ELSE n_sent END AS n_due
    FROM events LEFT JOIN {{named_cars}} USING (car_id)
)
SELECT 'enriched_log' AS topic, *, n_due AS expected, n_enriched AS found FROM described
UNION ALL
SELECT 'alert_log', *,
       CASE WHEN speed > 120 OR rpm > 6000 OR gear <> expected_gear THEN n_due ELSE 0 END, n_alerts
FROM described
