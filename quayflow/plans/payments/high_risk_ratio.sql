SELECT
    time_bucket(INTERVAL 30 SECOND, epoch_ms(timestamp_ms)) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    count(*) AS total_txns,
    count(*) FILTER (risk = 'high') AS high_risk_txns,
    high_risk_txns / total_txns AS fraud_ratio
FROM payments LEFT JOIN card_risk USING (card_id)
WHERE timestamp_ms IS NOT NULL
GROUP BY window_start
