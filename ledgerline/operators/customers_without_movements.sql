-- customers_without_movements: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
)
SELECT h.holder_id, count(DISTINCT a.account_id) AS accounts
FROM (SELECT DISTINCT holder_id FROM account_holders WHERE holder_id IS NOT NULL) h
LEFT JOIN accounts a ON a.holder_id = h.holder_id AND a.account_id IS NOT NULL
WHERE h.holder_id NOT IN (SELECT customer_id FROM silver)
GROUP BY h.holder_id
