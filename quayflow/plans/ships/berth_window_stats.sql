WITH calls AS (
    SELECT *, (epoch_us(departure_time) - epoch_us(arrival_time)) // 60000000 AS stay
    FROM ship_events
    WHERE NOT is_delete AND event_type IN ('ARRIVAL', 'DEPARTURE')
)
SELECT
    berth_id,
    time_bucket(INTERVAL 2 MINUTE, event_time::TIMESTAMP) AS window_start,
    window_start + INTERVAL 2 MINUTE AS window_end,
    count(*) FILTER (event_type = 'ARRIVAL') AS total_arrivals,
    count(*) FILTER (event_type = 'DEPARTURE') AS total_departures,
    (sum(stay) // count(stay))::BIGINT AS avg_turnaround_minutes
FROM calls
WHERE event_time IS NOT NULL
GROUP BY berth_id, window_start
