-- stream_customer_summary: reference SQL (DuckDB) over the input tables.
WITH deduped AS (
    SELECT movement_id, account_id, transaction_date, transaction_type, amount, file_name, arrived_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
),
silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM deduped m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
gold AS (
    SELECT customer_id, full_name, city,
           CAST(count(transaction_id) AS INTEGER) AS transaction_count,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) / count(amount) AS avg_amount
    FROM silver
    GROUP BY customer_id, full_name, city
)
SELECT * FROM gold
