-- The counters per `window_start` of a relation `alerts` that the including statement defines.
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (color_name SIMILAR TO '[Bb][Ll][Aa][Cc][Kk]') AS num_of_black,
       count(*) FILTER (color_name SIMILAR TO '[Ww][Hh][Ii][Tt][Ee]') AS num_of_white,
       count(*) FILTER (color_name SIMILAR TO '[Ss][Ii][Ll][Vv][Ee][Rr]') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM alerts
WHERE window_start IS NOT NULL
GROUP BY window_start
