WITH stays AS (
    SELECT
        location_code, status, event_time::TIMESTAMP AS since,
        lead(event_time::TIMESTAMP, 1, 'infinity') OVER timeline AS until
    FROM container_events
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY container_id ORDER BY event_time, seq)
), hours AS (
    SELECT DISTINCT date_trunc('hour', since) + INTERVAL 1 HOUR AS as_of FROM stays
)
SELECT
    as_of, location_code,
    count(*) AS in_port,
    count(*) FILTER (since + INTERVAL 24 HOUR < as_of) AS overstaying
FROM hours JOIN stays ON since < as_of AND as_of <= until
WHERE status = 'IN_PORT'
GROUP BY ALL
