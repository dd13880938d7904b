-- The cars whose model and color are in the catalogues.
SELECT car_id, driver_id, model_id, color_id,
       car_brand AS brand_name, car_model AS model_name, color_name
FROM cars JOIN car_models USING (model_id) JOIN car_colors USING (color_id)
