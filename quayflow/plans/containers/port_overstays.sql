WITH newest AS (
    SELECT *, (SELECT epoch_us(max(event_time)) FROM container_events) - epoch_us(event_time) AS age
    FROM container_events
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY event_time DESC, seq DESC) = 1
)
SELECT container_id, event_time::TIMESTAMP AS in_port_since, age / 3600000000 AS hours_in_port
FROM newest
WHERE status = 'IN_PORT' AND age > 86400000000
