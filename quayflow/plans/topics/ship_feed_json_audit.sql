SELECT
    seq,
    if(json_valid(payload), 'valid', 'invalid') AS status,
    row_number() OVER (PARTITION BY status ORDER BY seq) AS status_number,
    payload
FROM topic_messages
WHERE topic = 'shipEvent'
