-- data_quality_report: reference SQL (DuckDB) over the input tables.
SELECT c.table_name, c.check_name, CAST(c.bad_rows AS BIGINT) AS bad_rows, t.total_rows
FROM (
SELECT 'account_holders' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE holder_id IS NULL) AS bad_rows FROM account_holders
UNION ALL
SELECT 'account_holders', 'repeated_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM account_holders WHERE holder_id IS NOT NULL GROUP BY holder_id)
UNION ALL
SELECT 'account_holders', 'exact_repeat', (SELECT count(*) FROM account_holders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_holders))
UNION ALL
SELECT 'accounts' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE account_id IS NULL) AS bad_rows FROM accounts
UNION ALL
SELECT 'accounts', 'repeated_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id)
UNION ALL
SELECT 'accounts', 'exact_repeat', (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts))
UNION ALL
SELECT 'accounts', 'orphan_holder', count(*) FROM accounts c WHERE c.holder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_holders p WHERE p.holder_id = c.holder_id)
UNION ALL
SELECT 'movements' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE movement_id IS NULL) AS bad_rows FROM movements
UNION ALL
SELECT 'movements', 'repeated_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT count(*) AS c FROM movements WHERE movement_id IS NOT NULL GROUP BY movement_id)
UNION ALL
SELECT 'movements', 'exact_repeat', (SELECT count(*) FROM movements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movements))
UNION ALL
SELECT 'movements', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM movements
UNION ALL
SELECT 'movements', 'negative_amount', count(*) FILTER (WHERE amount < 0) FROM movements
UNION ALL
SELECT 'movements', 'unknown_type', count(*) FILTER (WHERE transaction_type IS NOT NULL AND upper(trim(transaction_type)) NOT IN ('DEPOSITO', 'RETIRO', 'TRANSFERENCIA')) FROM movements
UNION ALL
SELECT 'movements', 'orphan_account', count(*) FROM movements c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
) c(table_name, check_name, bad_rows)
JOIN (SELECT 'account_holders' AS table_name, count(*) AS total_rows FROM account_holders
      UNION ALL SELECT 'accounts', count(*) FROM accounts
      UNION ALL SELECT 'movements', count(*) FROM movements) t USING (table_name)
