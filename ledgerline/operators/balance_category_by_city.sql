-- balance_category_by_city: reference SQL (DuckDB) over the input tables.
SELECT lower(trim(h.city)) AS city_key, c.balance_category, count(DISTINCT c.account_id) AS accounts
FROM (SELECT DISTINCT account_id, holder_id, account_type, opened_date, balance, CASE WHEN balance < 500 THEN 'Bajo' WHEN balance < 2000 THEN 'Medio' WHEN balance IS NOT NULL THEN 'Alto' END AS balance_category
      FROM accounts WHERE account_id IS NOT NULL) c
JOIN (SELECT DISTINCT * FROM account_holders WHERE holder_id IS NOT NULL) h ON c.holder_id = h.holder_id
GROUP BY ALL
