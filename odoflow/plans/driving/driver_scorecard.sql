WITH driven AS (SELECT * FROM {{utc_readings}} JOIN cars USING (car_id))
SELECT * FROM {{driver_ranks}}
