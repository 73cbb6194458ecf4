-- orphan_accounts: reference SQL (DuckDB) over the input tables.
SELECT a.account_id, a.holder_id, a.account_type, a.opened_date, a.balance,
       CASE WHEN a.holder_id IS NULL THEN 'null_holder' ELSE 'unknown_holder' END AS reason,
       (SELECT count(*) FROM movements m WHERE m.account_id = a.account_id) AS movements
FROM accounts a
WHERE a.account_id IS NOT NULL
  AND (a.holder_id IS NULL OR NOT EXISTS (SELECT 1 FROM account_holders h WHERE h.holder_id = a.holder_id))
