WITH RECURSIVE steps AS (
    SELECT
        seq, container_id, event_time::TIMESTAMP AS happened,
        inspection_result IS NOT DISTINCT FROM 'RELEASED' AS is_release,
        row_number() OVER (PARTITION BY container_id ORDER BY event_time, seq) AS step
    FROM inspection_events
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL
), walk AS (
    SELECT seq, container_id, step, happened, happened AS opened_at, false AS closes
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT
        s.seq, s.container_id, s.step, s.happened,
        CASE WHEN w.closes THEN s.happened ELSE w.opened_at END,
        s.is_release AND NOT w.closes
    FROM walk w JOIN steps s ON s.container_id = w.container_id AND s.step = w.step + 1
)
SELECT
    seq AS release_seq, container_id, opened_at, happened AS released_at,
    (epoch_us(happened) - epoch_us(opened_at)) / 60000000 AS elapsed_minutes,
    elapsed_minutes > 10 AS is_violation
FROM walk
WHERE closes
