WITH batched AS (
    SELECT *, 8 * (row_number() OVER (ORDER BY received_at, message_id) - 1) // count(*) OVER ()
                  AS batch_no
    FROM {{alert_events}}
), seen AS (
    SELECT batch_no, max(max(event_time)) OVER earlier AS latest_before
    FROM batched
    GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT * FROM batched JOIN seen USING (batch_no)
    WHERE event_time IS NOT NULL
      AND coalesce(latest_before < window_start + INTERVAL 30 MINUTE, true)
)
SELECT DISTINCT
    batch_no::INTEGER AS batch_no, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) OVER so_far AS num_of_rows,
    count(*) FILTER (color_name SIMILAR TO '[Bb][Ll][Aa][Cc][Kk]') OVER so_far AS num_of_black,
    count(*) FILTER (color_name SIMILAR TO '[Ww][Hh][Ii][Tt][Ee]') OVER so_far AS num_of_white,
    count(*) FILTER (color_name SIMILAR TO '[Ss][Ii][Ll][Vv][Ee][Rr]') OVER so_far AS num_of_silver,
    max(speed) OVER so_far AS maximum_speed,
    max(gear) OVER so_far AS maximum_gear,
    max(rpm) OVER so_far AS maximum_rpm
FROM counted
WINDOW so_far AS (PARTITION BY window_start ORDER BY batch_no)
