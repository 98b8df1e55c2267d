WITH marked AS (
    SELECT *,
        coalesce(event_time > lag(event_time) OVER timeline + INTERVAL 2 MINUTE, true) AS begins
    FROM container_events
    WHERE event_time IS NOT NULL
    WINDOW timeline AS (ORDER BY event_time, seq)
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (ORDER BY event_time, seq) AS spell
    FROM marked
), bounded AS (
    SELECT *,
        (min(event_time) OVER spells)::TIMESTAMP AS window_start,
        (max(event_time) OVER spells)::TIMESTAMP + INTERVAL 2 MINUTE AS window_end
    FROM numbered
    WINDOW spells AS (PARTITION BY spell)
)
SELECT
    window_start, window_end, ship_id, location_code,
    avg(weight_kg) AS avg_weight,
    max(weight_kg) AS max_weight,
    min(weight_kg) AS min_weight
FROM bounded
GROUP BY ALL
