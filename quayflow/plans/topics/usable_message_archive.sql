SELECT
    seq, received_at::TIMESTAMP AS received_at, topic, msg_key, payload,
    received_at::TIMESTAMP::DATE AS received_day
FROM topic_messages
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) <> 'NULL' END
