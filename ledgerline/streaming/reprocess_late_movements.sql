-- reprocess_late_movements: all joined rows of each day and city, whenever they arrived.
SELECT m.transaction_date, lower(trim(h.city)) AS city_key, count(*) AS transactions, sum(m.amount) AS total_amount,
       count(*) FILTER (CAST(m.arrived_at AS DATE) >= m.transaction_date + INTERVAL 8 DAY) AS late_transactions
FROM movements m
JOIN accounts a ON m.account_id = a.account_id
JOIN account_holders h ON a.holder_id = h.holder_id
WHERE m.movement_id IS NOT NULL AND m.transaction_date IS NOT NULL
GROUP BY ALL
