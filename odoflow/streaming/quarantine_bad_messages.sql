WITH checked AS (
    SELECT message_id, value, object,
           CASE WHEN event_id IS NULL THEN 'event_id' WHEN event_time IS NULL THEN 'event_time'
                WHEN car_id IS NULL THEN 'car_id' WHEN speed IS NULL THEN 'speed'
                WHEN rpm IS NULL THEN 'rpm' WHEN gear IS NULL THEN 'gear' END AS missing,
           CASE WHEN speed NOT BETWEEN 0 AND 199 THEN 'speed'
                WHEN rpm NOT BETWEEN 0 AND 7999 THEN 'rpm'
                WHEN gear NOT BETWEEN 0 AND 6 THEN 'gear' END AS implausible
    FROM {{sensor_events}}
)
SELECT message_id,
       CASE WHEN object IS NULL THEN 'broken' WHEN missing IS NOT NULL THEN 'missing_field'
            ELSE 'out_of_range' END AS reason,
       CASE WHEN object IS NOT NULL THEN coalesce(missing, implausible) END AS bad_field,
       value
FROM checked
WHERE missing IS NOT NULL OR implausible IS NOT NULL
