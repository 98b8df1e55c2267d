WITH steps AS (
    SELECT *,
        event_time::TIMESTAMP + INTERVAL 24 HOUR AS deadline,
        lead(event_time::TIMESTAMP) OVER (PARTITION BY container_id ORDER BY event_time, seq) AS answer
    FROM container_events
    WHERE event_type IN ('LOAD', 'DELIVERED') AND container_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT seq AS load_seq, container_id, event_time::TIMESTAMP AS load_time, deadline
FROM steps
WHERE event_type = 'LOAD'
    AND (answer IS NULL OR answer > deadline)
    AND deadline <= (SELECT max(event_time)::TIMESTAMP FROM container_events)
