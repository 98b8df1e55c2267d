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
)
SELECT
    seq, card_id, amount, location_code, score,
    if(score >= 40, 'FRAUD', 'LEGIT') AS status,
    if(score >= 70, 'HIGH', 'NONE') AS severity,
    epoch_ms(timestamp_ms) AS event_time
FROM scored
