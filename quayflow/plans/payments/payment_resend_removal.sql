SELECT seq, transaction_id, card_id, amount, timestamp_ms
FROM payments
QUALIFY transaction_id IS NULL
    OR seq = min(seq) OVER (PARTITION BY transaction_id, card_id, amount, timestamp_ms)
