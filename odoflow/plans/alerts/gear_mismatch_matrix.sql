SELECT model_id, car_brand AS brand_name, car_model AS model_name,
       r.expected_gear::INTEGER AS expected_gear, gear, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id, r.expected_gear) AS gear_share
FROM {{utc_readings}} r JOIN cars USING (car_id) JOIN car_models USING (model_id)
WHERE speed IS NOT NULL AND gear IS NOT NULL
GROUP BY model_id, car_brand, car_model, r.expected_gear, gear
