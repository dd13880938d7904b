SELECT car_id, driver_id, model_id, color_id, NULL::TIMESTAMP AS changed_at
FROM cars ANTI JOIN car_changes USING (car_id)
UNION ALL
SELECT car_id, driver_id, model_id, color_id, timezone('UTC', changed_at)
FROM car_changes
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT retired
