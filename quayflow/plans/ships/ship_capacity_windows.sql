SELECT
    ship_id, ship_name,
    time_bucket(INTERVAL 5 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS total_arrivals,
    (sum(total_containers) // count(total_containers))::BIGINT AS avg_containers,
    avg(
        sign(total_containers) * sign(capacity_teu)
            * ((20000 * abs(total_containers::BIGINT) + abs(capacity_teu::BIGINT))
                // nullif(2 * abs(capacity_teu::BIGINT), 0)) / 100
    ) AS avg_utilization_percent,
    CASE
        WHEN avg_containers > 250 THEN 'Overloaded'
        WHEN avg_containers < 100 THEN 'Underloaded'
        ELSE 'Normal'
    END AS capacity_status
FROM ship_events
WHERE NOT is_delete AND event_type = 'ARRIVAL' AND event_time IS NOT NULL
GROUP BY ship_id, ship_name, window_start
