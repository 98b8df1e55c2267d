WITH followed AS (
    SELECT amount, chargeback, location_code,
        lag(location_code) OVER timeline AS came_from,
        timestamp_ms - lag(timestamp_ms) OVER timeline AS pause,
        row_number() OVER (PARTITION BY card_id, timestamp_ms ORDER BY seq) + count(*) OVER (
            PARTITION BY card_id ORDER BY timestamp_ms RANGE BETWEEN 10000 PRECEDING AND 1 PRECEDING
        ) AS recent
    FROM payments
    WHERE card_id IS NOT NULL AND timestamp_ms IS NOT NULL
    WINDOW timeline AS (PARTITION BY card_id ORDER BY timestamp_ms, seq)
), judged AS (
    SELECT *, if(amount > 200, 40, 0) + if(recent >= 3, 30, 0) + if(
        pause <= 120000 AND came_from <> location_code
        AND list_has_all(['NY', 'CA', 'TX', 'FL', 'IL'], [came_from, location_code]), 50, 0
    ) AS score
    FROM followed
    WHERE chargeback IS NOT NULL
), signals AS (
    SELECT chargeback,
        unnest(['AMOUNT', 'VELOCITY', 'SCORE']) AS signal,
        unnest([amount, recent, score]::DOUBLE[]) AS threshold
    FROM judged
), curves AS (
    SELECT DISTINCT signal, threshold,
        count(*) OVER higher AS alerts,
        count(*) FILTER (chargeback) OVER higher AS caught
    FROM signals
    WHERE threshold IS NOT NULL
    WINDOW higher AS (PARTITION BY signal ORDER BY threshold DESC)
)
SELECT *,
    caught / alerts AS alert_precision,
    caught / (SELECT nullif(count(*), 0) FROM judged WHERE chargeback) AS alert_recall
FROM curves
