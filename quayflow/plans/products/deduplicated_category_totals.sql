WITH newest AS (
    SELECT *
    FROM product_events
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, seq DESC) = 1
)
SELECT
    category,
    time_bucket(INTERVAL 1 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS total_products,
    sum(quantity)::BIGINT AS total_quantity,
    sum(weight_kg) AS total_weight
FROM newest
WHERE category IS NOT NULL
GROUP BY category, window_start
