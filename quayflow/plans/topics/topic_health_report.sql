WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind FROM topic_messages
)
SELECT
    topic,
    date_trunc('hour', received_at::TIMESTAMP) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (payload IS NULL) AS no_body,
    count(*) FILTER (payload IS NOT NULL AND kind IS NULL) AS malformed,
    count(*) FILTER (kind = 'NULL') AS json_nulls,
    count(*) FILTER (kind <> 'NULL') AS usable,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM parsed
GROUP BY ALL
