SELECT
    seq, product_id, container_id, event_time::TIMESTAMP AS event_time,
    CASE
        WHEN p.event_time IS NULL THEN 'NO_TIME'
        WHEN container_id IS NULL THEN 'NO_CONTAINER_ID'
        ELSE 'NO_NEARBY_EVENT'
    END AS reason
FROM product_events p
ANTI JOIN container_events c ON c.container_id = p.container_id
    AND abs(epoch_us(c.event_time) - epoch_us(p.event_time)) <= 300000000
