WITH scans AS (
    SELECT *,
        time_bucket(INTERVAL 1 MINUTE, event_time::TIMESTAMP) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end
    FROM product_events
    WHERE event_time IS NOT NULL
)
SELECT
    'PRODUCT' AS agg_level, window_start, window_end, category, product_name, product_id, status,
    sum(quantity)::BIGINT AS total_qty,
    sum(weight_kg) AS total_weight,
    avg(weight_kg) AS avg_weight,
    count(*) AS event_count
FROM scans
GROUP BY ALL
UNION ALL
SELECT
    'SUBCATEGORY', window_start, window_end, category, product_name, NULL, NULL,
    sum(quantity)::BIGINT, sum(weight_kg), NULL, count(*)
FROM scans
GROUP BY ALL
UNION ALL
SELECT
    'CATEGORY', window_start, window_end, category, NULL, NULL, NULL,
    sum(quantity)::BIGINT, sum(weight_kg), NULL, count(*)
FROM scans
GROUP BY ALL
