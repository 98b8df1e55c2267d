WITH clockings AS (
    SELECT DISTINCT
        seq, coalesce(nullif(staff_id, ''), 'UNK') AS person, event_type,
        event_time::TIMESTAMP AS happened
    FROM staff_events
    WHERE event_type IN ('START_SHIFT', 'END_SHIFT') AND event_time IS NOT NULL
), shifts AS (
    SELECT *, (epoch_us(happened) - epoch_us(lag(happened) OVER timeline)) // 1000000 AS duration
    FROM clockings
    WINDOW timeline AS (PARTITION BY person ORDER BY happened, seq)
    QUALIFY event_type = 'END_SHIFT' AND lag(event_type) OVER timeline = 'START_SHIFT'
)
SELECT seq AS end_seq, person AS staff_id, happened AS end_time, duration AS duration_seconds
FROM shifts
