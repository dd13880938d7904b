-- The decoded alert topic, with the quarter hour of each message.
SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
FROM {{decoded_messages}}
WHERE topic = 'alert_messages'
