-- amount_histogram: reference SQL (DuckDB) over the input tables.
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
SELECT upper(trim(transaction_type)) AS type_key,
       CASE WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero' WHEN amount < 1 THEN '<1'
            ELSE CAST(CAST(pow(10, floor(log10(amount))) AS HUGEINT) AS VARCHAR) END AS bucket,
       count(*) AS movements, sum(amount) AS total_amount
FROM deduped WHERE amount IS NOT NULL GROUP BY ALL
