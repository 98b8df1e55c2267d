SELECT
    product_id, seq, container_id, ship_id, product_name, category, quantity, weight_kg, status,
    event_time::TIMESTAMP AS event_time
FROM product_events
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, seq DESC) = 1
