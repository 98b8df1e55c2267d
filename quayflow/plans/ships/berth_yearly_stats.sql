WITH calls AS (
    SELECT *, (epoch_us(departure_time) - epoch_us(arrival_time)) // 60000000 AS stay
    FROM ship_events
    WHERE NOT is_delete AND event_type IN ('ARRIVAL', 'DEPARTURE')
)
SELECT
    berth_id, event_type,
    year(arrival_time::TIMESTAMP)::INTEGER AS arrival_year,
    count(*) FILTER (event_type = 'ARRIVAL') AS total_arrivals,
    count(*) FILTER (event_type = 'DEPARTURE') AS total_departures,
    (sum(stay) // count(stay))::BIGINT AS avg_turnaround_minutes
FROM calls
GROUP BY berth_id, event_type, arrival_year
