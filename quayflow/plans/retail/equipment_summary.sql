WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'equipment'
), objects AS (
    SELECT * FROM parsed WHERE json_type(body) = 'OBJECT'
), stock AS (
    SELECT
        seq, topic, received_at,
        CASE WHEN json_type(body, 'event_type') = 'VARCHAR' THEN body ->> 'event_type' END
            AS event_type,
        CASE WHEN json_type(body, 'product_id') = 'VARCHAR' THEN body ->> 'product_id' END
            AS product_id,
        CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(body ->> 'event_time',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(body ->> 'event_time' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
    FROM objects
)
SELECT
    product_id,
    coalesce(sum(quantity) FILTER (event_type = 'sold'), 0)::BIGINT AS total_sold,
    coalesce(sum(quantity) FILTER (event_type = 'returned'), 0)::BIGINT AS total_returned,
    coalesce(sum(quantity) FILTER (event_type = 'received'), 0)::BIGINT - total_sold AS net_inventory,
    max(event_time) AS last_update
FROM stock
GROUP BY product_id
