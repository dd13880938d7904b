SELECT window_start, lower(color_name) AS color, count(*) AS num_of_rows,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM {{timed_alerts}}
GROUP BY ALL
