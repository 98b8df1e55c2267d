SELECT
    ship_id,
    year(event_time::TIMESTAMP)::INTEGER AS event_year,
    sum(total_containers)::BIGINT AS total_containers
FROM ship_events
WHERE NOT is_delete
GROUP BY ship_id, event_year
