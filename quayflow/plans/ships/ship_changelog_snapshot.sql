SELECT
    ship_id, seq AS last_seq, imo_number, ship_name, flag, capacity_teu, total_containers,
    event_type, berth_id,
    arrival_time::TIMESTAMP AS arrival_time,
    departure_time::TIMESTAMP AS departure_time,
    status,
    event_time::TIMESTAMP AS event_time
FROM ship_events
WHERE ship_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY seq DESC) = 1 AND NOT is_delete
