WITH sightings AS (
    SELECT *, (status IS NOT DISTINCT FROM 'IN_PORT')::INTEGER AS in_port
    FROM container_events
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL
), changes AS (
    SELECT *,
        in_port - lag(in_port, 1, 0) OVER (PARTITION BY container_id ORDER BY event_time, seq) AS step
    FROM sightings
)
SELECT
    seq, container_id, event_time::TIMESTAMP AS event_time,
    (sum(step) OVER (ORDER BY event_time, seq))::BIGINT AS in_port_count
FROM changes
