SELECT
    'HIGH_VALUE_BURST' AS alert_rule,
    account_id,
    time_bucket(INTERVAL 1 MINUTE, epoch_ms(timestamp_ms)) AS window_start,
    count(*) AS cnt
FROM payments
WHERE timestamp_ms IS NOT NULL AND amount > 5000
GROUP BY account_id, window_start
HAVING count(*) >= 3
UNION ALL
SELECT
    'MULTI_CITY',
    account_id,
    time_bucket(INTERVAL 4 MINUTE, epoch_ms(timestamp_ms)) AS window_start,
    count(DISTINCT city)
FROM payments
WHERE timestamp_ms IS NOT NULL
GROUP BY account_id, window_start
HAVING count(DISTINCT city) > 1
