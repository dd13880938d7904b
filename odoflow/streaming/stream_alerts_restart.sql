SELECT message_id,
       CASE WHEN received_at::DATE < max(received_at::DATE) OVER () THEN 1 ELSE 2 END AS run_no,
       event_id, car_id, speed, rpm, gear
FROM {{enriched_events}}
QUALIFY is_alert
