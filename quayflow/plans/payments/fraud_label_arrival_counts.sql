SELECT
    time_bucket(INTERVAL 30 SECOND, received_at::TIMESTAMP) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    CASE WHEN amount > 1000 THEN 'FRAUD' ELSE 'GENUINE' END AS fraud_label,
    count(*) AS txn_count
FROM payments
GROUP BY window_start, fraud_label
