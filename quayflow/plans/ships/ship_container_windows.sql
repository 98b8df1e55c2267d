SELECT
    window_seconds,
    time_bucket(to_seconds(window_seconds), event_time::TIMESTAMP) AS window_start,
    window_start + to_seconds(window_seconds) AS window_end,
    ship_id,
    CASE WHEN window_seconds = 30 THEN year(window_start)::INTEGER END AS event_year,
    sum(total_containers)::BIGINT AS total_container
FROM (SELECT *, unnest([60, 30]) AS window_seconds FROM ship_events)
WHERE NOT is_delete AND event_time IS NOT NULL
GROUP BY window_seconds, window_start, ship_id
