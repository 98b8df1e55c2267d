SELECT
    event_time::TIMESTAMP::DATE AS inspection_day,
    count(*) AS total,
    count(*) FILTER (inspection_result IN ('FLAGGED', 'HELD')) AS flagged,
    flagged / total AS rate
FROM inspection_events
WHERE event_time IS NOT NULL
GROUP BY inspection_day
