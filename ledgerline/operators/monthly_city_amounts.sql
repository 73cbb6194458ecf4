-- monthly_city_amounts: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
monthly AS (
    SELECT lower(trim(city)) AS city_key, strftime(transaction_date, '%Y-%m') AS month,
           count(*) AS transactions, sum(amount) AS total_amount
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT m.city_key, m.month, m.transactions, m.total_amount, p.total_amount AS prev_total,
       CASE WHEN p.total_amount <> 0 THEN 100.0 * (m.total_amount - p.total_amount) / p.total_amount END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON m.city_key IS NOT DISTINCT FROM p.city_key
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
