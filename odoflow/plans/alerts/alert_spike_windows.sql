WITH counts AS (
    SELECT window_start, count(*) AS num_of_rows FROM {{timed_alerts}} GROUP BY window_start
), judged AS (
    SELECT *, CASE WHEN window_start >= min(window_start) OVER () + INTERVAL 2 HOUR
                   THEN coalesce(sum(num_of_rows) OVER recent, 0) / 8 END AS baseline
    FROM counts
    WINDOW recent AS (
        ORDER BY window_start
        RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 15 MINUTE PRECEDING
    )
)
SELECT *, CASE WHEN baseline IS NOT NULL THEN num_of_rows >= 10 AND num_of_rows > 2 * baseline END
              AS is_spike
FROM judged
