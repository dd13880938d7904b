WITH offsets AS (
    SELECT *, speed - mean_speed AS dx, rpm - mean_rpm AS dy
    FROM {{engine_readings}} JOIN {{gear_moments}} USING (model_id, gear)
    WHERE n >= 30 AND determinant > 0
)
SELECT event_id, event_time, car_id, speed, rpm, gear, model_id,
       n * n * (yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / determinant AS score
FROM offsets
WHERE score > 14
