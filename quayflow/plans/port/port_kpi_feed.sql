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
        lag(CASE WHEN arrival_time IS NULL THEN departure_time END)
            OVER (PARTITION BY container_id ORDER BY happened, seq) AS left_open
    FROM steps
), trips AS (
    SELECT *,
        epoch_us(arrival_time) - epoch_us(coalesce(
            departure_time, CASE WHEN happened <= left_open + INTERVAL 6 HOUR THEN left_open END
        )) AS span
    FROM followed
), clockings AS (
    SELECT DISTINCT
        seq, coalesce(nullif(staff_id, ''), 'UNK') AS person, event_type,
        event_time::TIMESTAMP AS happened
    FROM staff_events
    WHERE event_type IN ('START_SHIFT', 'END_SHIFT') AND event_time IS NOT NULL
), shifts AS (
    SELECT *, (epoch_us(happened) - epoch_us(lag(happened) OVER timeline)) // 1000000 AS duration
    FROM clockings
    WINDOW timeline AS (PARTITION BY person ORDER BY happened, seq)
    QUALIFY event_type = 'END_SHIFT' AND lag(event_type) OVER timeline = 'START_SHIFT'
)
SELECT
    'throughput' AS metric,
    coalesce(nullif(destination, ''), 'UNK') AS entity,
    max(event_time)::TIMESTAMP AS metric_time,
    count(*)::DOUBLE AS metric_value
FROM product_events
WHERE event_time IS NOT NULL
GROUP BY entity, time_bucket(INTERVAL 5 MINUTE, event_time::TIMESTAMP)
UNION ALL
SELECT
    'inspection_failure_rate', NULL, event_time::TIMESTAMP::DATE::TIMESTAMP AS midnight,
    count(*) FILTER (inspection_result IN ('FLAGGED', 'HELD')) / count(*)
FROM inspection_events
WHERE event_time IS NOT NULL
GROUP BY midnight
UNION ALL
SELECT 'shift_duration', person, happened, duration FROM shifts
UNION ALL
SELECT 'dwell_time', container_id, arrival_time, greatest(span // 1000000, 0)
FROM trips
WHERE span IS NOT NULL
