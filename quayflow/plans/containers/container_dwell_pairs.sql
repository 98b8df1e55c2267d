SELECT
    m.seq AS unload_seq,
    d.seq AS delivered_seq,
    m.container_id,
    m.location_code AS yard,
    m.event_time::TIMESTAMP AS unload_time,
    (epoch_us(d.event_time) - epoch_us(m.event_time)) / 1000000 AS dwell_seconds
FROM container_events m
JOIN container_events d ON d.container_id = m.container_id AND d.event_time > m.event_time
WHERE m.event_type = 'UNLOAD' AND d.status = 'DELIVERED'
