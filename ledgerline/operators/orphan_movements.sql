-- orphan_movements: reference SQL (DuckDB) over the input tables.
SELECT *, CASE WHEN account_id IS NULL THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM movements m
WHERE movement_id IS NOT NULL
  AND (account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = m.account_id))
