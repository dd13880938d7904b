-- The messages of the alert topic that have an event time.
SELECT * FROM {{alert_events}} WHERE event_time IS NOT NULL
