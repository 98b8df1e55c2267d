WITH moves AS (
    SELECT *,
        count(*) FILTER (event_type = 'UNLOAD') OVER (
            PARTITION BY ship_id ORDER BY event_time, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS unloads_before
    FROM container_events
    WHERE event_type IN ('LOAD', 'UNLOAD') AND ship_id IS NOT NULL AND event_time IS NOT NULL
), turnarounds AS (
    SELECT
        max(seq) FILTER (event_type = 'UNLOAD') AS unload_seq,
        ship_id,
        min(event_time::TIMESTAMP) FILTER (event_type = 'LOAD') AS load_time,
        max(event_time::TIMESTAMP) FILTER (event_type = 'UNLOAD') AS unload_time,
        epoch_us(unload_time) - epoch_us(load_time) AS span
    FROM moves
    GROUP BY ship_id, unloads_before
)
SELECT
    unload_seq, ship_id, load_time, unload_time,
    round_even(span / 36000000, 0) / 100 AS turnaround_hours
FROM turnarounds
WHERE span IS NOT NULL
