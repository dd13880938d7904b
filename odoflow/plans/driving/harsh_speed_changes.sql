SELECT car_id, event_time, speed, previous_time, previous_speed,
       CASE WHEN speed < previous_speed THEN 'braking' ELSE 'acceleration' END AS kind
FROM {{speed_points}}
WHERE event_time <= previous_time + INTERVAL 10 SECOND AND abs(speed - previous_speed) > 30
