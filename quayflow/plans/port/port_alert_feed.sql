WITH reports AS (
    SELECT *,
        CASE WHEN regexp_full_match(departure_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(departure_text AS TIMESTAMPTZ)::TIMESTAMP END AS departure_time,
        CASE WHEN regexp_full_match(arrival_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(arrival_text AS TIMESTAMPTZ)::TIMESTAMP END AS arrival_time
    FROM truck_events
), steps AS (
    SELECT
        seq, departure_time, arrival_time,
        coalesce(nullif(container_id, ''), 'UNK') AS container_id,
        coalesce(event_time::TIMESTAMP, departure_time, arrival_time) AS happened
    FROM reports
    WHERE departure_time IS NOT NULL OR arrival_time IS NOT NULL
), followed AS (
    SELECT *,
        departure_time + INTERVAL 6 HOUR AS deadline,
        lead(happened) OVER (PARTITION BY container_id ORDER BY happened, seq) AS answer
    FROM steps
)
SELECT
    'inspection_flag' AS alert, seq AS source_seq, container_id, inspection_id, inspection_result,
    notes AS details, event_time::TIMESTAMP AS alert_time
FROM inspection_events
WHERE inspection_result IN ('FLAGGED', 'HELD')
UNION ALL
SELECT
    'missing_arrival', seq, container_id, NULL, NULL,
    'No arrival seen within 6h of departure', deadline
FROM followed
WHERE arrival_time IS NULL
    AND (answer IS NULL OR answer > deadline)
    AND deadline <= (SELECT max(happened) FROM steps)
