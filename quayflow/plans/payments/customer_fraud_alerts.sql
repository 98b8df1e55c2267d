WITH timed AS (
    SELECT *, floor(timestamp_ms / 1000)::BIGINT AS clock_second
    FROM payments
    WHERE customer_id IS NOT NULL AND timestamp_ms IS NOT NULL
), counted AS (
    SELECT *,
        count(DISTINCT clock_second) OVER (
            PARTITION BY customer_id ORDER BY clock_second RANGE BETWEEN 10 PRECEDING AND CURRENT ROW
        )::INTEGER AS active_seconds
    FROM timed
)
SELECT seq, alert_rule, customer_id, amount, location_code, active_seconds
FROM (SELECT *, unnest(['HIGH_AMOUNT', 'RAPID_USE', 'SUSPICIOUS_LOCATION']) AS alert_rule FROM counted)
WHERE CASE alert_rule
    WHEN 'HIGH_AMOUNT' THEN amount > 1000
    WHEN 'RAPID_USE' THEN active_seconds >= 3
    ELSE location_code IN ('TX', 'FL')
END
