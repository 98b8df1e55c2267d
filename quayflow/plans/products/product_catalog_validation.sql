WITH catalog(category, names) AS (
    VALUES
        ('Food', ['Rice', 'Wheat', 'Bananas', 'Apples', 'Oranges']),
        ('Automobile', ['Car', 'Truck', 'Motorbike', 'SpareParts']),
        ('Electronics', ['TV', 'Laptop', 'Smartphone', 'Tablet', 'Router']),
        ('Furniture', ['Chair', 'Table', 'Sofa', 'Bed', 'Desk']),
        ('Clothing', ['Shirt', 'Jeans', 'Shoes', 'Jacket'])
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM topic_messages
    WHERE topic = 'productEvent'
), members AS (
    SELECT *,
        CASE WHEN json_type(body, 'category') = 'VARCHAR' THEN body ->> 'category' END AS category,
        CASE WHEN json_type(body, 'name') = 'VARCHAR' THEN body ->> 'name' END AS product_name,
        CASE WHEN json_type(body, 'status') = 'VARCHAR' THEN body ->> 'status' END AS status,
        CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN (body ->> 'quantity')::DOUBLE END AS quantity,
        CASE WHEN json_type(body, 'weightKg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> 'weightKg')::DOUBLE END AS weight
    FROM parsed
), checked AS (
    SELECT seq, payload,
        CASE WHEN json_type(body) = 'OBJECT' THEN list_concat(
            CASE
                WHEN names IS NULL THEN ['Invalid category']
                WHEN list_contains(names, product_name) IS NOT TRUE THEN ['Invalid product name']
            END,
            CASE WHEN (quantity > 0) IS NOT TRUE THEN ['Invalid quantity'] END,
            CASE WHEN (weight > 0) IS NOT TRUE THEN ['Invalid weight'] END,
            CASE WHEN status IN ('IN_CONTAINER', 'UNLOADED', 'DELIVERED')
                THEN [] ELSE ['Invalid status'] END
        ) ELSE ['Invalid JSON'] END AS errors
    FROM members LEFT JOIN catalog USING (category)
)
SELECT seq, len(errors) = 0 AS is_valid, errors, payload
FROM checked
