SELECT topic, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       sum(expected)::BIGINT AS n_expected,
       sum(found)::BIGINT AS n_found,
       sum(greatest(expected - found, 0))::BIGINT AS n_missing,
       sum(CASE WHEN expected > 0 THEN greatest(found - expected, 0) ELSE 0 END)::BIGINT
           AS n_repeated,
       sum(CASE WHEN expected = 0 THEN found ELSE 0 END)::BIGINT AS n_unexpected
FROM {{delivery_ledger}}
WHERE expected + found > 0
GROUP BY ALL
