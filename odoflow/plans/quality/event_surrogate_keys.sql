SELECT event_id, min(received_at) AS first_received,
       999999 + row_number() OVER (ORDER BY min(received_at), event_id) AS event_key
FROM {{utc_readings}}
WHERE event_id IS NOT NULL
GROUP BY event_id
