WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'flight'
), objects AS (
    SELECT * FROM parsed WHERE json_type(body) = 'OBJECT'
), reports AS (
    SELECT
        CASE WHEN json_type(body, 'flight') = 'VARCHAR' THEN body ->> 'flight' END AS flight,
        CASE WHEN json_type(body, 'airline') = 'VARCHAR' THEN body ->> 'airline' END AS airline,
        CASE WHEN regexp_full_match(body ->> 'timestamp',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
    FROM objects
)
SELECT
    airline,
    time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS flight_count,
    count(flight) AS named_flight_count
FROM reports
WHERE event_time IS NOT NULL
GROUP BY airline, window_start
