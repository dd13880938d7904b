-- The messages of all topics with their payload fields typed.
WITH typed AS (
    SELECT topic, message_id, name,
           token::JSON ->> '$' AS text,
           CASE WHEN regexp_full_match(token, '-?\d+') THEN try_cast(token AS BIGINT) END AS whole,
           try_cast(token AS FLOAT) AS number,
           CASE
               WHEN whole BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamp(whole * 1000000)
               WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                   THEN try_cast(text AS TIMESTAMP)
               WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                   THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
           END AS instant
    FROM {{payload_fields}}
), events AS (
    SELECT topic, message_id,
           max(text) FILTER (name = 'event_id') AS event_id,
           max(instant) FILTER (name = 'event_time') AS event_time,
           max(whole) FILTER (name = 'car_id') AS car_id,
           try_cast(max(whole) FILTER (name = 'speed') AS INTEGER) AS speed,
           try_cast(max(whole) FILTER (name = 'rpm') AS INTEGER) AS rpm,
           try_cast(max(whole) FILTER (name = 'gear') AS INTEGER) AS gear,
           max(text) FILTER (name = 'brand_name') AS brand_name,
           max(text) FILTER (name = 'model_name') AS model_name,
           max(text) FILTER (name = 'color_name') AS color_name,
           max(number) FILTER (name = 'expected_gear') AS expected_gear
    FROM typed
    GROUP BY ALL
)
SELECT *,
       speed > 120 AS speed_rule,
       gear <> expected_gear::DOUBLE AS gear_rule,
       rpm > 6000 AS rpm_rule,
       coalesce(speed_rule OR gear_rule OR rpm_rule, false) AS is_alert
FROM {{topic_messages}} LEFT JOIN events USING (topic, message_id)
