WITH suspects AS (
    SELECT container_id, last(inspection_result ORDER BY seq) AS last_inspection_result
    FROM inspection_events
    GROUP BY container_id
    HAVING bool_or(inspection_result IN ('FLAGGED', 'HELD'))
), newest AS (
    SELECT *
    FROM product_events
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, seq DESC) = 1
)
SELECT
    last_inspection_result, category, status AS product_status,
    count(DISTINCT container_id) AS containers,
    count(*) AS products,
    sum(quantity)::BIGINT AS total_quantity,
    sum(weight_kg) AS total_weight
FROM newest JOIN suspects USING (container_id)
GROUP BY ALL
