SELECT message_id, rule_name, event_id, date_trunc('millisecond', event_time) AS event_time,
       car_id, speed, rpm, gear
FROM (
    SELECT *, unnest(['speed', 'gear', 'rpm']) AS rule_name,
           unnest([speed_rule, gear_rule, rpm_rule]) AS holds
    FROM {{enriched_events}}
)
WHERE holds
