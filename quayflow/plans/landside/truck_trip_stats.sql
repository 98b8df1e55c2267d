WITH reports AS (
    SELECT *,
        CASE WHEN regexp_full_match(departure_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(departure_text AS TIMESTAMPTZ)::TIMESTAMP END AS departure_time,
        CASE WHEN regexp_full_match(arrival_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(arrival_text AS TIMESTAMPTZ)::TIMESTAMP END AS arrival_time
    FROM truck_events
), trips AS (
    SELECT *, epoch_us(arrival_time) - epoch_us(departure_time) AS span
    FROM reports
    WHERE truck_id IS NOT NULL
)
SELECT
    seq, truck_id,
    count(span) OVER so_far AS trip_count,
    coalesce(round_even(sum(span) OVER so_far / (trip_count * 6000000), 0) / 10, 0)
        AS avg_trip_minutes,
    status AS last_event_status,
    event_time::TIMESTAMP AS event_time
FROM trips
WINDOW so_far AS (PARTITION BY truck_id ORDER BY seq)
