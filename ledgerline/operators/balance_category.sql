-- balance_category: reference SQL (DuckDB) over the input tables.
SELECT account_id, holder_id, account_type, opened_date, balance, CASE WHEN balance < 500 THEN 'Bajo' WHEN balance < 2000 THEN 'Medio' WHEN balance IS NOT NULL THEN 'Alto' END AS balance_category
FROM accounts WHERE account_id IS NOT NULL
