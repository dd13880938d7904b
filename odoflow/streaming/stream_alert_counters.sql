WITH alerts AS {{timed_alerts}}
SELECT * FROM {{window_counters}} ORDER BY window_start
