SELECT message_id, event_id, event_time, car_id, speed, rpm, gear FROM {{sensor_events}}
