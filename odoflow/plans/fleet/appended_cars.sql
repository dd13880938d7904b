-- The cars followed by every change that is not a retirement.
SELECT car_id, driver_id, model_id, color_id FROM cars
UNION ALL
SELECT car_id, driver_id, model_id, color_id FROM car_changes WHERE NOT retired
