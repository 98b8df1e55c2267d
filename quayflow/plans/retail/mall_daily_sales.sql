WITH receipts AS (
    SELECT DISTINCT *
    FROM mall_receipts
    WHERE topic IN ('mallFloor1', 'mallFloor2', 'mallFloor3', 'mallFloor4', 'mallFloor5')
)
SELECT
    'SHOP' AS agg_level, transaction_date::DATE AS txn_day, shop_number AS unit_number,
    count(*) AS total_transactions, sum(transaction_amount) AS total_amount
FROM receipts
GROUP BY ALL
UNION ALL
SELECT 'FLOOR', transaction_date::DATE, floor_number, count(*), sum(transaction_amount)
FROM receipts
GROUP BY ALL
