-- amount_quantiles_by_type: reference SQL (DuckDB) over the input tables.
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
SELECT type_key, count(*) AS movements,
       max(amount) FILTER (WHERE pos = greatest(1, (n * 50 + 99) // 100)) AS p50,
       max(amount) FILTER (WHERE pos = greatest(1, (n * 90 + 99) // 100)) AS p90,
       max(amount) FILTER (WHERE pos = greatest(1, (n * 99 + 99) // 100)) AS p99,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT upper(trim(transaction_type)) AS type_key, amount,
           row_number() OVER (PARTITION BY upper(trim(transaction_type)) ORDER BY amount) AS pos,
           count(*) OVER (PARTITION BY upper(trim(transaction_type))) AS n
    FROM deduped WHERE amount IS NOT NULL
) GROUP BY type_key
