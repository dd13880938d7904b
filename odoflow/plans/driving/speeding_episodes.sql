WITH numbered AS (
    SELECT *, count(*) FILTER (
                  previous_speed <= 120 OR event_time > previous_time + INTERVAL 60 SECOND
              ) OVER (PARTITION BY car_id ORDER BY event_time) AS episode
    FROM {{speed_points}}
    WHERE speed > 120
)
SELECT car_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS n_points, max(speed) AS maximum_speed,
       first(event_time ORDER BY speed DESC, event_time) AS peak_time
FROM numbered
GROUP BY car_id, episode
