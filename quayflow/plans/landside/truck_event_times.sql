WITH reports AS (
    SELECT *,
        CASE WHEN regexp_full_match(departure_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(departure_text AS TIMESTAMPTZ)::TIMESTAMP END AS departure_time,
        CASE WHEN regexp_full_match(arrival_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(arrival_text AS TIMESTAMPTZ)::TIMESTAMP END AS arrival_time
    FROM truck_events
), chosen AS (
    SELECT *,
        CASE
            WHEN event_time IS NOT NULL THEN 'event'
            WHEN departure_time IS NOT NULL THEN 'departure'
            WHEN coalesce(departure_text, '') = '' AND arrival_time IS NOT NULL THEN 'arrival'
            ELSE 'received'
        END AS time_source
    FROM reports
)
SELECT
    seq, departure_time, arrival_time,
    CASE time_source
        WHEN 'event' THEN event_time::TIMESTAMP
        WHEN 'departure' THEN departure_time
        WHEN 'arrival' THEN arrival_time
        ELSE received_at::TIMESTAMP
    END AS resolved_time,
    time_source
FROM chosen
