WITH arrivals AS (
    SELECT topic, event_id, min(received_at) AS arrived
    FROM {{decoded_messages}}
    WHERE event_id IS NOT NULL AND topic IN ('sensor_messages', 'enriched_log', 'alert_log')
    GROUP BY ALL
), hops(hop, source, target) AS (
    VALUES ('enrichment', 'sensor_messages', 'enriched_log'),
           ('detection', 'enriched_log', 'alert_log'),
           ('end_to_end', 'sensor_messages', 'alert_log')
), hours AS (
    SELECT hop, time_bucket(INTERVAL 1 HOUR, a.arrived) AS hour_start, count(*) AS n_events,
           list_sort(list(floor((epoch_us(b.arrived) - epoch_us(a.arrived)) / 1000)::BIGINT)) AS ms
    FROM hops
    JOIN arrivals a ON a.topic = source
    JOIN arrivals b ON b.topic = target AND b.event_id = a.event_id
    GROUP BY ALL
)
SELECT hop, hour_start, n_events,
       ms[(50 * n_events + 99) // 100] AS latency_p50_ms,
       ms[(95 * n_events + 99) // 100] AS latency_p95_ms,
       ms[(99 * n_events + 99) // 100] AS latency_p99_ms,
       ms[n_events] AS maximum_latency_ms
FROM hours
