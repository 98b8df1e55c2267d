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
)
SELECT seq AS arrival_seq, container_id, arrival_time, greatest(span // 1000000, 0) AS dwell_seconds
FROM trips
WHERE span IS NOT NULL
