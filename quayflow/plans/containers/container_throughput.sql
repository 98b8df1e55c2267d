SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    event_type,
    count(*) AS total_events
FROM container_events
WHERE event_time IS NOT NULL
GROUP BY window_start, event_type
