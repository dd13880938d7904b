SELECT speed_limit, rpm_limit, gear_slack,
       count(received_at) AS n_alerts, count(DISTINCT car_id) AS n_cars
FROM unnest([100, 120, 140]) s(speed_limit)
JOIN unnest([5000, 6000, 7000]) r(rpm_limit) ON true
JOIN unnest([0, 1]) g(gear_slack) ON true
LEFT JOIN {{utc_readings}}
    ON speed > speed_limit OR rpm > rpm_limit OR abs(gear - expected_gear) > gear_slack
GROUP BY ALL
