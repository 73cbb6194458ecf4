-- account_type_mix_by_city: reference SQL (DuckDB) over the input tables.
SELECT lower(trim(h.city)) AS city_key, upper(trim(a.account_type)) AS type_key,
       count(DISTINCT a.account_id) AS accounts, sum(CASE WHEN NOT isnan(a.balance) THEN a.balance END) AS total_balance
FROM (SELECT DISTINCT * FROM accounts WHERE account_id IS NOT NULL) a
JOIN (SELECT DISTINCT * FROM account_holders WHERE holder_id IS NOT NULL) h ON a.holder_id = h.holder_id
GROUP BY ALL
