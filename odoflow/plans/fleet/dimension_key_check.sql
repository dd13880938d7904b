WITH repeated AS (
    SELECT car_id, count(*) AS dimension_rows,
           count(DISTINCT (driver_id, model_id, color_id)) AS n_versions,
           (SELECT count(*) FROM sensor_readings r WHERE r.car_id = c.car_id) AS n_readings
    FROM {{appended_cars}} c
    GROUP BY car_id
    HAVING count(*) > 1
)
SELECT *, n_readings * (dimension_rows - 1) AS surplus_rows FROM repeated
