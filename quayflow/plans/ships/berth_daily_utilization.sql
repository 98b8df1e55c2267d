WITH calls AS (
    SELECT berth_id, arrival_time::TIMESTAMP AS arrived, departure_time::TIMESTAMP AS departed
    FROM ship_events
    WHERE NOT is_delete AND event_type = 'DEPARTURE' AND ship_id IS NOT NULL
        AND departure_time > arrival_time
    QUALIFY row_number() OVER (PARTITION BY ship_id, arrival_time ORDER BY seq DESC) = 1
), days AS (
    SELECT *, unnest(range(date_trunc('day', arrived)::TIMESTAMP, departed, INTERVAL 1 DAY)) AS midnight
    FROM calls
    WHERE berth_id IS NOT NULL
), moves AS (
    SELECT berth_id, midnight, epoch_us(greatest(arrived, midnight)) AS moment, 1 AS change FROM days
    UNION ALL
    SELECT berth_id, midnight, epoch_us(least(departed, midnight + INTERVAL 1 DAY)), -1 FROM days
), levels AS (
    SELECT *, sum(change) OVER timeline AS present, lead(moment) OVER timeline - moment AS lasts
    FROM moves
    WINDOW timeline AS (PARTITION BY berth_id, midnight ORDER BY moment, change)
)
SELECT
    berth_id,
    midnight::DATE AS berth_day,
    count(*) FILTER (change = 1) AS calls,
    max(present)::BIGINT AS peak_calls,
    sum(if(present > 0, lasts, 0)) / 1000000 AS busy_seconds,
    sum(if(present > 1, lasts, 0)) / 1000000 AS overlap_seconds,
    busy_seconds / 86400 AS utilization
FROM levels
GROUP BY berth_id, midnight
