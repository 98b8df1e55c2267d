SELECT
    p.seq AS product_seq,
    c.seq AS container_seq,
    p.product_id, p.container_id, p.ship_id, p.product_name, p.category, p.quantity, p.weight_kg,
    p.status AS product_status,
    strftime(p.event_time::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%g') AS product_ts,
    c.location_code AS container_location,
    c.seal_number AS container_seal,
    c.status AS container_status,
    strftime(c.event_time::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%g') AS container_ts,
    p.event_time::TIMESTAMP AS product_event_time,
    c.event_time::TIMESTAMP AS container_event_time
FROM product_events p
JOIN container_events c ON c.container_id = p.container_id
    AND abs(epoch_us(c.event_time) - epoch_us(p.event_time)) <= 300000000
