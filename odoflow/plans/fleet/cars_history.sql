WITH states AS (
    SELECT *, CASE WHEN NOT retired THEN [driver_id, model_id, color_id]::VARCHAR END AS state
    FROM {{car_states}}
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY car_id ORDER BY since)
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY car_id ORDER BY since) AS valid_to FROM turns
)
SELECT car_id, (row_number() OVER (PARTITION BY car_id ORDER BY since))::INTEGER AS version_no,
       CASE WHEN isfinite(since) THEN since END AS valid_from, valid_to,
       driver_id, model_id, color_id
FROM periods
WHERE NOT retired
