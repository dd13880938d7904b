WITH runs AS (
    SELECT message_id, car_id,
           CASE WHEN received_at::DATE < max(received_at::DATE) OVER () THEN 1 ELSE 2 END AS run_no
    FROM {{sensor_events}}
), fleets AS (
    SELECT 1 AS run_no, * FROM {{named_cars}}
    UNION ALL
    SELECT 2, * FROM {{named_changed_cars}}
)
SELECT message_id, run_no, car_id, driver_id, brand_name, model_name, color_name
FROM runs JOIN fleets USING (run_no, car_id)
