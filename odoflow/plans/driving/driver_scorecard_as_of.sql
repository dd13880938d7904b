WITH driven AS (
    SELECT r.*, driver_id
    FROM {{utc_readings}} r
    ASOF JOIN {{car_states}} s ON r.car_id = s.car_id AND r.event_time >= s.since
    WHERE NOT retired
)
SELECT * FROM {{driver_ranks}}
