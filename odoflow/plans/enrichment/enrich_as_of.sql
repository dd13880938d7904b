SELECT event_id, event_time, r.car_id, speed, rpm, gear, driver_id, model_id, color_id, change_id
FROM {{utc_readings}} r
ASOF JOIN {{car_states}} s ON r.car_id = s.car_id AND r.event_time >= s.since
WHERE NOT retired
