WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic IN ('salestransactions', 'inventoryupdates', 'returns')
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
            THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity
    FROM objects
)
SELECT
    seq, topic, received_at, product_id,
    if(topic = 'salestransactions', quantity::BIGINT, 0) AS sold,
    if(topic = 'returns', quantity::BIGINT, 0) AS returned,
    CASE
        WHEN topic = 'inventoryupdates' AND event_type = 'shipment_received' THEN quantity::BIGINT
        WHEN topic = 'inventoryupdates' AND event_type = 'shipment_sent' THEN -(quantity::BIGINT)
        ELSE 0
    END AS shipment_delta
FROM stock
