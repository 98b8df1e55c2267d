SELECT
    coalesce(nullif(destination, ''), 'UNK') AS warehouse,
    time_bucket(INTERVAL 5 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS event_count,
    max(event_time)::TIMESTAMP AS last_event_time
FROM product_events
WHERE event_time IS NOT NULL
GROUP BY warehouse, window_start
