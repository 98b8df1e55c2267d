WITH versions AS (
    SELECT *, (CASE WHEN is_delete THEN received_at ELSE event_time END)::TIMESTAMP AS valid_from
    FROM ship_events
    WHERE ship_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ship_id, valid_from ORDER BY seq DESC) = 1
)
SELECT
    ship_id, valid_from,
    lead(valid_from) OVER (PARTITION BY ship_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    seq, ship_name, capacity_teu, total_containers, status
FROM versions
QUALIFY NOT is_delete
