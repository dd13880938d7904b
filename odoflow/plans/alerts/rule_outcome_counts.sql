SELECT CASE e.speed_rule WHEN true THEN 'fired' WHEN false THEN 'clear' ELSE 'unknown' END
           AS speed_rule,
       CASE e.gear_rule WHEN true THEN 'fired' WHEN false THEN 'clear' ELSE 'unknown' END
           AS gear_rule,
       CASE e.rpm_rule WHEN true THEN 'fired' WHEN false THEN 'clear' ELSE 'unknown' END
           AS rpm_rule,
       is_alert, count(*) AS n_messages,
       count(*) / (SELECT count(*) FROM enriched_messages) AS message_share
FROM {{enriched_events}} e
GROUP BY 1, 2, 3, 4
