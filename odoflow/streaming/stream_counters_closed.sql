WITH arrivals AS (
    SELECT *, received_at::DATE AS day FROM {{timed_alerts}}
), seen AS (
    SELECT day, max(max(event_time)) OVER earlier AS latest_before,
           max(max(event_time)) OVER () AS latest
    FROM arrivals
    GROUP BY day
    WINDOW earlier AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), alerts AS (
    SELECT * FROM arrivals JOIN seen USING (day)
    WHERE latest >= window_start + INTERVAL 30 MINUTE
      AND coalesce(latest_before < window_start + INTERVAL 30 MINUTE, true)
)
SELECT * FROM {{window_counters}}
