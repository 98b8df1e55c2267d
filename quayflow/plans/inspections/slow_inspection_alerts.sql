WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'tinspectionEvent'
), objects AS (
    SELECT * FROM parsed WHERE json_type(body) = 'OBJECT'
)
SELECT
    seq,
    CASE WHEN json_type(body, 'containerId') = 'VARCHAR' THEN body ->> 'containerId' END
        AS container_id,
    CASE WHEN json_type(body, 'processingMinutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'processingMinutes')::DOUBLE END AS processing_minutes
FROM objects
WHERE processing_minutes > 30
