SELECT car_id, car_id IN (SELECT car_id FROM cars) AS registered,
       count(received_at) AS n_readings,
       count(received_at) FILTER (event_time IS NULL) AS n_no_time,
       count(received_at) FILTER (speed IS NULL OR rpm IS NULL OR gear IS NULL) AS n_incomplete,
       count(received_at) FILTER (
           speed NOT BETWEEN 0 AND 199 OR rpm NOT BETWEEN 0 AND 7999 OR gear NOT BETWEEN 0 AND 6
       ) AS n_out_of_range,
       max(event_time) AS last_seen
FROM cars FULL JOIN {{utc_readings}} USING (car_id)
WHERE car_id IS NOT NULL
GROUP BY 1, 2
