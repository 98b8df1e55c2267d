WITH scored AS (
    SELECT *,
        if(amount > 200, 40, 0)
        + if(timestamp_ms - lag(timestamp_ms, 2) OVER timeline <= 10000, 30, 0)
        + if(
            timestamp_ms - lag(timestamp_ms) OVER timeline <= 120000
            AND location_code <> lag(location_code) OVER timeline
            AND location_code IN ('NY', 'CA', 'TX', 'FL', 'IL')
            AND lag(location_code) OVER timeline IN ('NY', 'CA', 'TX', 'FL', 'IL'),
            50, 0
        ) AS score
    FROM payments
    WHERE card_id IS NOT NULL AND timestamp_ms IS NOT NULL
    WINDOW timeline AS (PARTITION BY card_id ORDER BY timestamp_ms, seq)
), days AS (
    SELECT
        epoch_ms(timestamp_ms)::DATE AS txn_day,
        card_id,
        sum(score)::BIGINT AS total_score,
        count(*) FILTER (score >= 40) AS fraud_txns
    FROM scored
    GROUP BY ALL
)
SELECT
    txn_day,
    row_number() OVER (PARTITION BY txn_day ORDER BY total_score DESC, card_id)::INTEGER
        AS review_rank,
    card_id, total_score, fraud_txns,
    coalesce(risk, 'unknown') AS risk_level
FROM days LEFT JOIN card_risk USING (card_id)
WHERE fraud_txns > 0
QUALIFY review_rank <= 20
