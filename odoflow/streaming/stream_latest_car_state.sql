SELECT car_id, message_id, event_time, speed, rpm, gear,
       count(*) OVER (PARTITION BY car_id) AS n_messages
FROM {{sensor_events}}
WHERE car_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_time DESC, message_id DESC) = 1
