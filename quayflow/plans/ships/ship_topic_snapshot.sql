WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'shipEvent'
)
SELECT
    coalesce(msg_key, CASE WHEN json_type(body, 'shipId') = 'VARCHAR' THEN body ->> 'shipId' END)
        AS ship_id,
    seq AS last_seq,
    CASE WHEN json_type(body, 'imoNumber') = 'VARCHAR' THEN body ->> 'imoNumber' END AS imo_number,
    CASE WHEN json_type(body, 'name') = 'VARCHAR' THEN body ->> 'name' END AS ship_name,
    CASE WHEN json_type(body, 'flag') = 'VARCHAR' THEN body ->> 'flag' END AS flag,
    CASE WHEN json_type(body, 'capacityTEU') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'capacityTEU' AS INTEGER) END AS capacity_teu,
    CASE WHEN json_type(body, 'totalContainers') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'totalContainers' AS INTEGER) END AS total_containers,
    CASE WHEN json_type(body, 'eventType') = 'VARCHAR' THEN body ->> 'eventType' END AS event_type,
    CASE WHEN json_type(body, 'berthId') = 'VARCHAR' THEN body ->> 'berthId' END AS berth_id,
    CASE WHEN regexp_full_match(body ->> 'arrivalTime',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(body ->> 'arrivalTime' AS TIMESTAMPTZ)::TIMESTAMP END AS arrival_time,
    CASE WHEN regexp_full_match(body ->> 'departureTime',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(body ->> 'departureTime' AS TIMESTAMPTZ)::TIMESTAMP END AS departure_time,
    CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN body ->> 'status' END AS status,
    CASE WHEN regexp_full_match(body ->> 'timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS event_time
FROM parsed
WHERE (payload IS NULL OR json_type(body) = 'OBJECT') AND ship_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY seq DESC) = 1 AND payload IS NOT NULL
