SELECT
    container_id,
    seq AS last_seq,
    inspection_result AS last_inspection_result,
    inspector_id AS last_inspector_id,
    event_time::TIMESTAMP AS last_inspection_time
FROM inspection_events
WHERE container_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY seq DESC) = 1
