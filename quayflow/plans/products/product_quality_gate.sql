WITH scans AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS scanned_at
    FROM product_events
), checked AS (
    SELECT seq, list_concat(
        []::VARCHAR[],
        CASE WHEN coalesce(product_id, '') IN ('', 'null') THEN ['missing_field_productId'] END,
        CASE WHEN coalesce(container_id, '') IN ('', 'null') THEN ['missing_field_containerId'] END,
        CASE WHEN coalesce(ship_id, '') IN ('', 'null') THEN ['missing_field_shipId'] END,
        CASE WHEN coalesce(product_name, '') IN ('', 'null') THEN ['missing_field_name'] END,
        CASE WHEN coalesce(category, '') IN ('', 'null') THEN ['missing_field_category'] END,
        CASE WHEN quantity IS NULL THEN ['missing_field_quantity'] END,
        CASE WHEN weight_kg IS NULL THEN ['missing_field_weightKg'] END,
        CASE WHEN coalesce(status, '') IN ('', 'null') THEN ['missing_field_status'] END,
        CASE WHEN coalesce(time_text, '') IN ('', 'null') THEN ['missing_field_timestamp'] END,
        CASE WHEN coalesce(category, '') NOT IN ('Food', 'Automobile', 'Electronics', 'Furniture', 'Clothing')
            THEN ['invalid_category'] END,
        CASE WHEN coalesce(status, '') NOT IN ('IN_CONTAINER', 'UNLOADED', 'DELIVERED')
            THEN ['invalid_status'] END,
        CASE WHEN coalesce(quantity, 0) NOT BETWEEN 1 AND 10000 THEN ['invalid_quantity'] END,
        CASE WHEN coalesce(weight_kg, 0) NOT BETWEEN 0.5 AND 100000 THEN ['invalid_weight'] END,
        CASE WHEN starts_with(ship_id, 'SHIP_') IS NOT TRUE THEN ['invalid_shipId'] END,
        CASE WHEN starts_with(container_id, 'CONT_') IS NOT TRUE THEN ['invalid_containerId'] END,
        CASE WHEN scanned_at IS NULL THEN ['invalid_timestamp_format'] END,
        CASE WHEN scanned_at > received_at::TIMESTAMP + INTERVAL 5 MINUTE
            THEN ['timestamp_in_future'] END,
        CASE WHEN scanned_at <= received_at::TIMESTAMP - INTERVAL 3651 DAY
            THEN ['timestamp_too_old'] END,
        CASE WHEN category = 'Automobile' AND weight_kg < 100 THEN ['auto_weight_too_low'] END,
        CASE WHEN category = 'Food' AND status = 'DELIVERED' AND quantity < 5
            THEN ['food_delivery_qty_too_low'] END
    ) AS errors
    FROM scans
)
SELECT seq, len(errors) = 0 AS is_valid, errors
FROM checked
