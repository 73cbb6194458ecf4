-- account_running_total: reference SQL (DuckDB) over the input tables.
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
SELECT account_id, transaction_date, day_amount,
       sum(day_amount) OVER (PARTITION BY account_id ORDER BY transaction_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM (
    SELECT account_id, transaction_date, coalesce(sum(amount), 0) AS day_amount
    FROM deduped WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
