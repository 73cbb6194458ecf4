-- segment_migration: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
years AS (
    SELECT customer_id,
           count(*) FILTER (WHERE year(transaction_date) = 2023) AS r1,
           sum(amount) FILTER (WHERE year(transaction_date) = 2023) AS t1,
           count(*) FILTER (WHERE year(transaction_date) = 2024) AS r2,
           sum(amount) FILTER (WHERE year(transaction_date) = 2024) AS t2
    FROM silver WHERE year(transaction_date) IN (2023, 2024) GROUP BY customer_id
)
SELECT CASE WHEN r1 > 0 THEN CASE WHEN t1 >= 1000 THEN 'Alto valor' WHEN t1 >= 500 THEN 'Valor medio' ELSE 'Valor base' END END AS segment_2023,
       CASE WHEN r2 > 0 THEN CASE WHEN t2 >= 1000 THEN 'Alto valor' WHEN t2 >= 500 THEN 'Valor medio' ELSE 'Valor base' END END AS segment_2024,
       count(*) AS customers
FROM years GROUP BY ALL
