WITH RECURSIVE assignments AS (
    SELECT DISTINCT car_id, driver_id FROM {{appended_cars}}
), reachable(car_id, other_car) AS (
    SELECT car_id, car_id FROM assignments
    UNION
    SELECT r.car_id, b.car_id
    FROM reachable r
    JOIN assignments a ON a.car_id = r.other_car
    JOIN assignments b ON b.driver_id = a.driver_id
), members AS (
    SELECT car_id, min(other_car) AS pool_id FROM reachable GROUP BY car_id
), pools AS (
    SELECT pool_id, count(DISTINCT car_id) AS pool_cars, count(DISTINCT driver_id) AS pool_drivers
    FROM members JOIN assignments USING (car_id)
    GROUP BY pool_id
)
SELECT car_id, pool_id, pool_cars, pool_drivers FROM members JOIN pools USING (pool_id)
