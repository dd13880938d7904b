SELECT CASE grouping(brand_name, model_name, color_name)
           WHEN 0 THEN 'brand_model_color' WHEN 1 THEN 'brand_model' WHEN 2 THEN 'brand_color'
           WHEN 3 THEN 'brand' WHEN 6 THEN 'color' ELSE 'all' END AS grouping_level,
       brand_name, model_name, color_name,
       count(*) AS num_of_rows, count(DISTINCT car_id) AS n_cars, max(speed) AS maximum_speed
FROM {{timed_alerts}}
GROUP BY GROUPING SETS (
    (brand_name, model_name, color_name), (brand_name, model_name), (brand_name, color_name),
    (brand_name), (color_name), ()
)
HAVING count(*) > 0
