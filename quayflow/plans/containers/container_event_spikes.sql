SELECT
    time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP) - to_seconds(10 * step) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    event_type,
    count(*) AS total_events,
    count(*) > 500 AS is_spike
FROM (SELECT *, unnest(range(6)) AS step FROM container_events)
WHERE event_time IS NOT NULL
GROUP BY window_start, event_type
