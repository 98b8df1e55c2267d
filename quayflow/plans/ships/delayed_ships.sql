WITH stays AS (
    SELECT *, (epoch_us(departure_time) - epoch_us(arrival_time)) // 60000000 AS stay
    FROM ship_events
    WHERE NOT is_delete AND status = 'DEPARTED'
), compared AS (
    SELECT *, (sum(stay) OVER () // count(stay) OVER ())::BIGINT AS mean FROM stays
)
SELECT
    seq, ship_id, ship_name, berth_id, flag,
    stay AS actual_dwell_minutes, mean AS expected_dwell_minutes, stay - mean AS delay_minutes
FROM compared
WHERE stay > mean
