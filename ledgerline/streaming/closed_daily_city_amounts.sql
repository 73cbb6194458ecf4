-- closed_daily_city_amounts: reference SQL (DuckDB) over the input tables.
SELECT m.transaction_date, lower(trim(h.city)) AS city_key, count(*) AS transactions,
       CAST(sum(CAST(m.amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM movements m
JOIN accounts a ON m.account_id = a.account_id
JOIN account_holders h ON a.holder_id = h.holder_id
WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
  AND m.transaction_date IS NOT NULL
  AND CAST(m.arrived_at AS DATE) < m.transaction_date + INTERVAL 8 DAY
  AND m.transaction_date + INTERVAL 8 DAY <= (SELECT max(CAST(arrived_at AS DATE)) FROM movements)
GROUP BY ALL
