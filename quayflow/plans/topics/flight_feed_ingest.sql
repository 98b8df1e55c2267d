WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'flight'
), objects AS (
    SELECT * FROM parsed WHERE json_type(body) = 'OBJECT'
)
SELECT
    seq,
    CASE WHEN json_type(body, 'flight') = 'VARCHAR' THEN body ->> 'flight' END AS flight,
    CASE WHEN json_type(body, 'airline') = 'VARCHAR' THEN body ->> 'airline' END AS airline,
    CASE WHEN json_type(body, 'altitude') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'altitude' AS INTEGER) END AS altitude,
    CASE WHEN json_type(body, 'speed') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'speed' AS INTEGER) END AS speed,
    CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN body ->> 'status' END AS status,
    CASE WHEN regexp_full_match(body ->> 'timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
FROM objects
