WITH scans AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS scanned_at
    FROM product_events
), passed AS (
    SELECT *,
        replace(weight_kg::VARCHAR::DECIMAL(23, 17)::VARCHAR, '.', '')::HUGEINT AS units,
        regexp_replace(product_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped
    FROM scans
    WHERE product_id NOT IN ('', 'null') AND product_name NOT IN ('', 'null')
        AND starts_with(container_id, 'CONT_') AND starts_with(ship_id, 'SHIP_')
        AND category IN ('Food', 'Automobile', 'Electronics', 'Furniture', 'Clothing')
        AND status IN ('IN_CONTAINER', 'UNLOADED', 'DELIVERED')
        AND quantity BETWEEN if(category = 'Food' AND status = 'DELIVERED', 5, 1) AND 10000
        AND weight_kg BETWEEN if(category = 'Automobile', 100, 0.5) AND 100000
        AND scanned_at <= received_at::TIMESTAMP + INTERVAL 5 MINUTE
        AND scanned_at > received_at::TIMESTAMP - INTERVAL 3651 DAY
), fractions AS (
    -- Units are 1e-17 kg. The total is a / b hundredths, and the density units / c thousandths.
    SELECT *, units * quantity AS a, 1000000000000000 AS b, 100000000000000::HUGEINT * quantity AS c
    FROM passed
)
SELECT
    seq, product_id,
    coalesce(array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
    ], ''), '') AS product_name,
    (a // b + (2 * (a % b) + (a // b) % 2 > b)::INTEGER) / 100 AS total_weight_kg,
    (units // c + (2 * (units % c) + (units // c) % 2 > c)::INTEGER) / 1000 AS density_kg_per_unit,
    lower(category) AS partition_category,
    scanned_at::DATE AS partition_date
FROM fractions
