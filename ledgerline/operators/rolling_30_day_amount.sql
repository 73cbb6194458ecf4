-- rolling_30_day_amount: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
daily AS (
    SELECT customer_id, transaction_date, sum(amount) AS day_amount, count(*) AS n
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT customer_id, transaction_date, day_amount,
       sum(day_amount) OVER w AS rolling_amount, CAST(sum(n) OVER w AS BIGINT) AS rolling_count
FROM daily
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
