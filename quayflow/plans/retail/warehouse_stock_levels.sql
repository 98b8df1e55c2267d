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
        CASE WHEN json_type(body, 'warehouse_id') = 'VARCHAR' THEN body ->> 'warehouse_id' END
            AS warehouse_id,
        CASE WHEN json_type(body, 'product_id') = 'VARCHAR' THEN body ->> 'product_id' END
            AS product_id,
        CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(body ->> 'event_time',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(body ->> 'event_time' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
    FROM objects
), movements AS (
    SELECT *,
        quantity::BIGINT * CASE
            WHEN topic = 'returns' THEN 1
            WHEN topic = 'salestransactions' THEN -1
            WHEN event_type = 'shipment_received' THEN 1
            WHEN event_type = 'shipment_sent' THEN -1
        END AS moved
    FROM stock
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), balances AS (
    SELECT *,
        sum(moved) OVER (PARTITION BY warehouse_id, product_id ORDER BY event_time, seq) AS balance
    FROM movements
    WHERE moved IS NOT NULL
)
SELECT
    warehouse_id, product_id, event_time::DATE AS stock_day,
    sum(moved)::BIGINT AS net_change,
    last(balance ORDER BY event_time, seq)::BIGINT AS closing_stock,
    min(balance)::BIGINT AS lowest_stock
FROM balances
GROUP BY ALL
