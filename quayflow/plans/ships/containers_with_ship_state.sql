WITH versions AS (
    SELECT *, (CASE WHEN is_delete THEN received_at ELSE event_time END)::TIMESTAMP AS valid_from
    FROM ship_events
    WHERE ship_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ship_id, valid_from ORDER BY seq DESC) = 1
)
SELECT
    c.seq, c.container_id, c.ship_id, c.container_size, c.weight_kg,
    CASE WHEN NOT v.is_delete THEN v.capacity_teu::DOUBLE END AS capacity_teu,
    CASE WHEN NOT v.is_delete THEN c.weight_kg / nullif(v.capacity_teu::DOUBLE * 1000, 0) END
        AS utilization_ratio,
    CASE WHEN NOT v.is_delete THEN v.status END AS ship_status,
    c.location_code,
    c.status AS container_status,
    c.event_time::TIMESTAMP AS event_time
FROM (SELECT * FROM container_events WHERE event_time IS NOT NULL) c
ASOF LEFT JOIN versions v ON v.ship_id = c.ship_id AND c.event_time::TIMESTAMP >= v.valid_from
