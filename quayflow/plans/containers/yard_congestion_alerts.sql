SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time::TIMESTAMP) - to_minutes(step) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    location_code,
    count(*) AS event_count
FROM (SELECT *, unnest(range(10)) AS step FROM container_events)
WHERE event_time IS NOT NULL AND location_code IS NOT NULL
GROUP BY window_start, location_code
HAVING count(*) > 10
