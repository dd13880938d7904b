SELECT 'cars' AS table_name, car_id AS row_id, 'no_driver' AS problem
FROM cars WHERE driver_id IS NULL
UNION ALL
SELECT 'cars', car_id, 'unknown_model' FROM cars ANTI JOIN car_models USING (model_id)
UNION ALL
SELECT 'cars', car_id, 'unknown_color' FROM cars ANTI JOIN car_colors USING (color_id)
UNION ALL
SELECT 'car_models', model_id, 'unused' FROM car_models ANTI JOIN cars USING (model_id)
UNION ALL
SELECT 'car_colors', color_id, 'unused' FROM car_colors ANTI JOIN cars USING (color_id)
UNION ALL
SELECT 'car_models', model_id, 'same_name' FROM car_models
QUALIFY count(*) OVER (PARTITION BY lower(trim(car_brand, ' ')), lower(trim(car_model, ' '))) > 1
UNION ALL
SELECT 'car_colors', color_id, 'same_name' FROM car_colors
QUALIFY count(*) OVER (PARTITION BY lower(trim(color_name, ' '))) > 1
