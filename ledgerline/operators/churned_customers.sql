-- churned_customers: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
last AS (
    SELECT customer_id, max(strftime(transaction_date, '%Y-%m')) AS last_active_month,
           max(year(transaction_date) * 12 + month(transaction_date)) AS m
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_active_month, CAST((SELECT max(m) FROM last) - m AS INTEGER) AS months_inactive
FROM last WHERE (SELECT max(m) FROM last) - m >= 3
