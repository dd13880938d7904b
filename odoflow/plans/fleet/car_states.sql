-- Every state that a car was put in, and since when.
SELECT car_id, '-infinity'::TIMESTAMP AS since, NULL::BIGINT AS change_id, false AS retired,
       driver_id, model_id, color_id
FROM cars
UNION ALL
SELECT car_id, timezone('UTC', changed_at), change_id, retired, driver_id, model_id, color_id
FROM car_changes
QUALIFY row_number() OVER (PARTITION BY car_id, changed_at ORDER BY change_id DESC) = 1
