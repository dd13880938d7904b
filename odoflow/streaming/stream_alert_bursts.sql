WITH alerts AS (
    SELECT *, lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS previous_time
    FROM {{timed_alerts}}
    WHERE car_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous_time + INTERVAL 5 MINUTE)
                  OVER (PARTITION BY car_id ORDER BY event_time) AS burst
    FROM alerts
)
SELECT car_id, min(event_time) AS first_alert, max(event_time) AS last_alert, count(*) AS n_alerts,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM numbered
GROUP BY car_id, burst
