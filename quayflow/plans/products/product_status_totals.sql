SELECT
    category,
    time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end,
    sum(quantity)::BIGINT AS total_quantity,
    sum(weight_kg) AS total_weight,
    count(*) FILTER (status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (status = 'UNLOADED') AS unloaded_count,
    avg(weight_kg) AS avg_weight
FROM product_events
WHERE event_time IS NOT NULL
GROUP BY category, window_start
