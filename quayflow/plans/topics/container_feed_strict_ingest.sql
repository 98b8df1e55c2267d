WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'containerEvent'
), objects AS (
    SELECT * FROM parsed WHERE json_type(body) = 'OBJECT'
), decoded AS (
    SELECT
        seq,
        body ->> 'containerId' AS container_id,
        body ->> 'shipId' AS ship_id,
        body ->> 'size' AS container_size,
        body ->> 'sealNumber' AS seal_number,
        body ->> 'eventType' AS event_type,
        body ->> 'location' AS location_code,
        body ->> 'status' AS status,
        CASE WHEN json_type(body, 'weightKg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> 'weightKg')::DOUBLE END AS weight_kg,
        CASE WHEN regexp_full_match(body ->> 'timestamp',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
    FROM objects
    WHERE coalesce(json_type(body, 'containerId'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'shipId'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'size'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'sealNumber'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'eventType'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'location'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, 'status'), 'NULL') IN ('NULL', 'VARCHAR')
        AND (coalesce(json_type(body, 'weightKg'), 'NULL') = 'NULL' OR weight_kg IS NOT NULL)
        AND (coalesce(json_type(body, 'timestamp'), 'NULL') = 'NULL' OR event_time IS NOT NULL)
)
SELECT parsed.seq, decoded.seq IS NOT NULL AS accepted, decoded.* EXCLUDE (seq)
FROM parsed LEFT JOIN decoded ON decoded.seq = parsed.seq
