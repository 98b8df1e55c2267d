WITH reports AS (
    SELECT *, (epoch_us(departure_time) - epoch_us(arrival_time)) // 3600000000 AS stay
    FROM ship_events
    WHERE NOT is_delete AND event_time IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 2 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 2 MINUTE AS window_end,
    count(DISTINCT ship_id) AS total_ships,
    sum(total_containers)::BIGINT AS total_containers,
    (sum(stay) // count(stay))::BIGINT AS avg_delay_hours,
    count(*) FILTER (event_type = 'DELAY') AS delay_count
FROM reports
GROUP BY window_start
