-- daily_amounts_by_type: reference SQL (DuckDB) over the input tables.
WITH deduped AS (
    SELECT movement_id, account_id, transaction_date, transaction_type, amount, file_name, arrived_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT transaction_date, upper(trim(transaction_type)) AS type_key, count(*) AS movements,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM deduped WHERE transaction_date IS NOT NULL GROUP BY ALL
