WITH ids AS (
    SELECT container_id FROM container_events
    UNION SELECT container_id FROM product_events
    UNION SELECT container_id FROM inspection_events
    UNION SELECT container_id FROM truck_events
), handled AS (
    SELECT
        container_id,
        count(*) AS event_count,
        min(event_time::TIMESTAMP) FILTER (event_type = 'LOAD') AS first_load_time,
        max(event_time::TIMESTAMP) FILTER (event_type = 'DELIVERED') AS last_delivery_time,
        last(status ORDER BY event_time, seq) FILTER (event_time IS NOT NULL) AS last_status,
        last(location_code ORDER BY event_time, seq) FILTER (event_time IS NOT NULL) AS last_location
    FROM container_events
    GROUP BY container_id
), cargo AS (
    SELECT container_id, count(DISTINCT product_id) AS product_count FROM product_events GROUP BY ALL
), inspected AS (
    SELECT
        container_id,
        count(*) FILTER (inspection_result IN ('FLAGGED', 'HELD')) AS flagged_count,
        last(inspection_result ORDER BY seq) AS last_inspection_result
    FROM inspection_events
    GROUP BY container_id
), hauled AS (
    SELECT container_id, count(DISTINCT truck_id) AS truck_count FROM truck_events GROUP BY ALL
)
SELECT
    container_id,
    coalesce(event_count, 0) AS event_count,
    first_load_time, last_delivery_time, last_status, last_location,
    coalesce(product_count, 0) AS product_count,
    coalesce(flagged_count, 0) AS flagged_count,
    last_inspection_result,
    coalesce(truck_count, 0) AS truck_count
FROM ids
LEFT JOIN handled USING (container_id)
LEFT JOIN cargo USING (container_id)
LEFT JOIN inspected USING (container_id)
LEFT JOIN hauled USING (container_id)
WHERE container_id <> ''
