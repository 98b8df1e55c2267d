SELECT seq, received_at::TIMESTAMP AS received_at, msg_key, payload
FROM topic_messages
WHERE topic = 'shipEvent'
