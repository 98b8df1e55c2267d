WITH objects AS (
    SELECT topic, received_at, payload, count(*) OVER (PARTITION BY topic) AS topic_objects
    FROM topic_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
), members AS (
    SELECT *, unnest(json_keys(payload)) AS member_name, unnest(json_type(payload, '$.*')) AS kind FROM objects
), tallies AS (
    SELECT topic, topic_objects, member_name,
        CASE kind
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS messages,
        min(received_at)::TIMESTAMP AS first_seen,
        max(received_at)::TIMESTAMP AS last_seen
    FROM members
    GROUP BY ALL
)
SELECT
    topic, member_name, json_type, messages,
    (topic_objects - sum(messages) OVER (PARTITION BY topic, member_name))::BIGINT AS absent_messages,
    json_type <> 'null' AND row_number() OVER (
        PARTITION BY topic, member_name ORDER BY json_type = 'null', messages DESC, json_type
    ) = 1 AS is_usual,
    first_seen, last_seen
FROM tallies
