-- dormant_accounts: reference SQL (DuckDB) over the input tables.
WITH as_of AS (SELECT max(transaction_date) AS d FROM movements),
last AS (SELECT account_id, max(transaction_date) AS last_date FROM movements WHERE account_id IS NOT NULL GROUP BY account_id),
known AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL)
SELECT k.account_id, l.last_date, CAST(date_diff('day', l.last_date, (SELECT d FROM as_of)) AS INTEGER) AS days_idle
FROM known k LEFT JOIN last l ON k.account_id = l.account_id
WHERE l.last_date IS NULL OR l.last_date < (SELECT d FROM as_of) - INTERVAL 90 DAY
