WITH calls AS (
    SELECT ship_id, arrival_time, departure_time, berth_id
    FROM ship_events
    WHERE NOT is_delete AND event_type = 'DEPARTURE' AND ship_id IS NOT NULL
        AND departure_time > arrival_time
    QUALIFY row_number() OVER (PARTITION BY ship_id, arrival_time ORDER BY seq DESC) = 1
)
SELECT
    c.ship_id,
    c.arrival_time::TIMESTAMP AS arrival_time,
    c.departure_time::TIMESTAMP AS departure_time,
    c.berth_id,
    count(*) FILTER (m.event_type = 'LOAD') AS loads,
    count(*) FILTER (m.event_type = 'UNLOAD') AS unloads,
    coalesce(sum(m.weight_kg), 0) AS handled_kg,
    count(m.seq) / ((epoch_us(c.departure_time) - epoch_us(c.arrival_time)) / 3600000000)
        AS moves_per_hour
FROM calls c
LEFT JOIN (SELECT * FROM container_events WHERE event_type IN ('LOAD', 'UNLOAD')) m
    ON m.ship_id = c.ship_id AND m.event_time BETWEEN c.arrival_time AND c.departure_time
GROUP BY c.ship_id, c.arrival_time, c.departure_time, c.berth_id
