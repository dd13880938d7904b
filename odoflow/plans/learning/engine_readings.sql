-- The readings with plausible speed, rpm and gear whose car has a model.
SELECT event_id, event_time, car_id, speed, rpm, gear, model_id
FROM {{utc_readings}} JOIN cars USING (car_id)
WHERE speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 AND gear BETWEEN 0 AND 6
  AND model_id IS NOT NULL
