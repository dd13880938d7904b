WITH events AS {{enriched_events}}
SELECT a.message_id AS rpm_message_id, b.message_id AS speed_message_id, a.car_id,
       a.event_time AS rpm_time, b.event_time AS speed_time, a.rpm, b.speed
FROM events a JOIN events b ON a.car_id = b.car_id
WHERE a.rpm > 6000 AND b.speed > 120
  AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 60 SECOND
