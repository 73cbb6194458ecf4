-- refresh_reconciliation: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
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
SELECT s.silver_rows, g.gold_rows, g.gold_transactions, s.silver_amount, g.gold_amount,
       (g.gold_transactions = s.silver_rows AND
        ((s.silver_amount IS NULL AND g.gold_amount IS NULL) OR
         abs(s.silver_amount - g.gold_amount) <= 1e-9 * greatest(abs(s.silver_amount), abs(g.gold_amount)))) AS balanced
FROM (SELECT count(*) AS silver_rows, sum(amount) AS silver_amount FROM silver) s,
     (SELECT count(*) AS gold_rows, CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS gold_transactions,
             sum(total_amount) AS gold_amount FROM gold) g
