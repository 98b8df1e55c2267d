SELECT
    time_bucket(INTERVAL 30 SECOND, epoch_ms(timestamp_ms)) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    count(*) FILTER (amount > 1000) AS fraud_count,
    count(*) - fraud_count AS genuine_count
FROM payments
WHERE timestamp_ms IS NOT NULL
GROUP BY window_start
