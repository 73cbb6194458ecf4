-- customer_360: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
)
SELECT h.holder_id,
       (SELECT count(DISTINCT account_id) FROM accounts a WHERE a.holder_id = h.holder_id AND a.account_id IS NOT NULL) AS accounts,
       (SELECT sum(CASE WHEN NOT isnan(balance) THEN balance END) FROM (SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL) d WHERE d.holder_id = h.holder_id) AS total_balance,
       coalesce(s.transactions, 0) AS transactions, s.total_amount, s.first_date, s.last_date
FROM (SELECT DISTINCT holder_id FROM account_holders WHERE holder_id IS NOT NULL) h
LEFT JOIN (SELECT customer_id, count(*) AS transactions, sum(amount) AS total_amount,
                  min(transaction_date) AS first_date, max(transaction_date) AS last_date
           FROM silver GROUP BY customer_id) s ON s.customer_id = h.holder_id
