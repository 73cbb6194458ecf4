-- cohort_retention: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
active AS (
    SELECT DISTINCT customer_id, year(transaction_date) * 12 + month(transaction_date) AS m
    FROM silver WHERE transaction_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(m) AS c FROM active GROUP BY customer_id)
SELECT printf('%04d-%02d', (c - 1) // 12, (c - 1) % 12 + 1) AS cohort_month,
       CAST(a.m - c AS INTEGER) AS months_since, count(*) AS active_customers,
       max(count(*)) OVER (PARTITION BY c) AS cohort_size
FROM active a JOIN cohorts USING (customer_id)
GROUP BY c, a.m
