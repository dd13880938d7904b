WITH alerts AS {{timed_alerts}},
seen AS (
    SELECT received_at, max(max(event_time)) OVER earlier AS latest_before
    FROM alerts
    GROUP BY received_at
    WINDOW earlier AS (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, coalesce(latest_before >= window_start + INTERVAL 30 MINUTE, false) AS is_late
    FROM alerts JOIN seen USING (received_at)
)
SELECT window_start, count(*) AS num_of_rows, count(*) FILTER (is_late) AS num_late,
       max(speed) AS maximum_speed, max(speed) FILTER (NOT is_late) AS maximum_speed_on_time
FROM judged
GROUP BY window_start
