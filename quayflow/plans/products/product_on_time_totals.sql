WITH judged AS (
    SELECT *,
        time_bucket(INTERVAL 1 MINUTE, event_time::TIMESTAMP) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        coalesce(max(event_time::TIMESTAMP) OVER earlier >= window_end + INTERVAL 5 SECOND, false)
            AS is_late
    FROM product_events
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    category, window_start, window_end,
    count(*) FILTER (NOT is_late) AS total_products,
    (sum(quantity) FILTER (NOT is_late))::BIGINT AS total_quantity,
    sum(weight_kg) FILTER (NOT is_late) AS total_weight,
    count(*) FILTER (is_late) AS late_products
FROM judged
WHERE category IS NOT NULL
GROUP BY ALL
