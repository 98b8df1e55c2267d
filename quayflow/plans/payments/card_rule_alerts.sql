WITH places(code, lat, lon) AS (
    VALUES
        ('NY', 40.7128, -74.0060),
        ('CA', 34.0522, -118.2437),
        ('TX', 29.7604, -95.3698),
        ('FL', 25.7617, -80.1918),
        ('IL', 41.8781, -87.6298)
), followed AS (
    SELECT *,
        lag(location_code) OVER timeline AS came_from,
        timestamp_ms - lag(timestamp_ms) OVER timeline AS pause,
        row_number() OVER (PARTITION BY card_id, timestamp_ms ORDER BY seq) + count(*) OVER (
            PARTITION BY card_id ORDER BY timestamp_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING
        ) AS recent
    FROM payments
    WHERE card_id IS NOT NULL AND timestamp_ms IS NOT NULL
    WINDOW timeline AS (PARTITION BY card_id ORDER BY timestamp_ms, seq)
), measured AS (
    SELECT
        followed.*,
        unnest(['HIGH_AMOUNT', 'VELOCITY', 'IMPOSSIBLE_TRAVEL']) AS alert_rule,
        CASE WHEN a.code <> b.code THEN 6371 * acos(
            sin(radians(a.lat)) * sin(radians(b.lat))
            + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))
        ) END AS km
    FROM followed
    LEFT JOIN places a ON a.code = came_from
    LEFT JOIN places b ON b.code = location_code
)
SELECT
    seq, alert_rule,
    if(alert_rule = 'VELOCITY', 'MEDIUM', 'HIGH') AS severity,
    card_id,
    epoch_ms(timestamp_ms) AS event_time,
    CASE alert_rule WHEN 'HIGH_AMOUNT' THEN amount END AS amount,
    CASE alert_rule WHEN 'VELOCITY' THEN recent END AS tx_count,
    CASE alert_rule WHEN 'VELOCITY' THEN 10 END AS window_sec,
    CASE alert_rule WHEN 'IMPOSSIBLE_TRAVEL' THEN came_from END AS from_location,
    CASE alert_rule WHEN 'IMPOSSIBLE_TRAVEL' THEN location_code END AS to_location,
    CASE alert_rule WHEN 'IMPOSSIBLE_TRAVEL' THEN round(km, 2) END AS distance_km
FROM measured
WHERE CASE alert_rule
    WHEN 'HIGH_AMOUNT' THEN measured.amount > 200
    WHEN 'VELOCITY' THEN recent >= 3
    ELSE pause <= 120000 AND km > 500
END
