-- upsert_holders: reference SQL (DuckDB) over the input tables.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY holder_id ORDER BY change_seq DESC) AS rn
        FROM holder_updates 
    ) WHERE rn = 1
)
SELECT DISTINCT holder_id, first_name, last_name, national_id, birth_date, city, 'base' AS origin
FROM account_holders
WHERE holder_id IS NOT NULL AND holder_id NOT IN (SELECT holder_id FROM latest)
UNION ALL
SELECT holder_id, first_name, last_name, national_id, birth_date, city, 'change'
FROM latest WHERE op = 'U'
