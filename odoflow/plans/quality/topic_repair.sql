SELECT topic, event_id, event_time, car_id, speed, rpm, gear,
       CASE WHEN topic = 'enriched_log' THEN driver_id END AS driver_id,
       CASE WHEN topic = 'enriched_log' THEN model_id END AS model_id,
       CASE WHEN topic = 'enriched_log' THEN color_id END AS color_id,
       brand_name, model_name, color_name, expected_gear
FROM (SELECT *, unnest(range(expected - found)) FROM {{delivery_ledger}})
