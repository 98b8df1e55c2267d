WITH feeds AS (
    SELECT 'container_events' AS feed, seq, epoch_us(event_time) AS moment FROM container_events
    UNION ALL SELECT 'ship_events', seq, epoch_us(event_time) FROM ship_events
    UNION ALL SELECT 'product_events', seq, epoch_us(event_time) FROM product_events
    UNION ALL SELECT 'payments', seq, timestamp_ms * 1000 FROM payments
), lags AS (
    SELECT feed, (max(moment) OVER (PARTITION BY feed ORDER BY seq) - moment) / 1000000 AS behind
    FROM feeds
    WHERE moment IS NOT NULL
)
SELECT
    feed, delay_seconds,
    count(*) AS timed_rows,
    count(*) FILTER (behind > delay_seconds) AS rows_behind,
    rows_behind / timed_rows AS share_behind,
    max(behind) AS max_lag_seconds
FROM (SELECT *, unnest([2, 5, 10, 30, 60]) AS delay_seconds FROM lags)
GROUP BY feed, delay_seconds
