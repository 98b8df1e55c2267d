WITH pairs AS (
    SELECT
        m.event_type AS kind,
        m.location_code AS yard,
        time_bucket(INTERVAL 1 MINUTE, m.event_time::TIMESTAMP) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        (epoch_us(d.event_time) - epoch_us(m.event_time)) / 1000000 AS gap
    FROM container_events m
    JOIN container_events d ON d.container_id = m.container_id AND d.event_time > m.event_time
    WHERE m.event_type IN ('LOAD', 'UNLOAD') AND d.status = 'DELIVERED'
)
SELECT
    CASE kind WHEN 'LOAD' THEN 'TURNAROUND' ELSE 'AVG_DWELL' END AS metric,
    yard, window_start, window_end, avg(gap) AS metric_value
FROM pairs
GROUP BY ALL
UNION ALL
SELECT 'DELAY_PERCENT', yard, window_start, window_end, 100 * count(*) FILTER (gap > 86400) / count(*)
FROM pairs
WHERE kind = 'UNLOAD'
GROUP BY ALL
