SELECT
    seq, ship_id, ship_name, capacity_teu, total_containers,
    sign(total_containers) * sign(capacity_teu)
        * ((20000 * abs(total_containers::BIGINT) + abs(capacity_teu::BIGINT))
            // nullif(2 * abs(capacity_teu::BIGINT), 0)) / 100 AS capacity_utilization_percent,
    CASE
        WHEN total_containers > 250 THEN 'Overloaded'
        WHEN total_containers < 100 THEN 'Underloaded'
        ELSE 'Normal'
    END AS capacity_status
FROM ship_events
WHERE NOT is_delete AND event_type = 'ARRIVAL'
