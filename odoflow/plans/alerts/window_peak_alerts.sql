WITH measured AS (
    SELECT window_start, message_id, event_time, car_id,
           unnest(['speed', 'gear', 'rpm']) AS measure, unnest([speed, gear, rpm]) AS peak_value
    FROM {{timed_alerts}}
)
SELECT window_start, measure, peak_value,
       count(*) OVER (PARTITION BY window_start, measure, peak_value) AS n_at_peak,
       message_id, event_time, car_id
FROM measured
WHERE peak_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY window_start, measure ORDER BY peak_value DESC, event_time, message_id
) = 1
