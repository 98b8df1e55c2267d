WITH loads AS (
    SELECT
        received_at::TIMESTAMP::DATE AS load_day, transaction_date::DATE AS txn_day, shop_number,
        count(*) AS added_transactions, sum(transaction_amount) AS added_amount
    FROM (SELECT DISTINCT * FROM mall_receipts)
    GROUP BY ALL
)
SELECT
    load_day, txn_day, shop_number,
    if(row_number() OVER so_far = 1, 'INSERT', 'UPDATE') AS change_kind,
    added_transactions,
    (sum(added_transactions) OVER so_far)::BIGINT AS total_transactions,
    sum(added_amount) OVER so_far AS total_amount
FROM loads
WINDOW so_far AS (PARTITION BY txn_day, shop_number ORDER BY load_day)
