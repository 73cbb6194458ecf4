-- duplicate_national_ids: reference SQL (DuckDB) over the input tables.
SELECT national_id, count(*) AS holders, list_sort(list(holder_id)) AS holder_ids
FROM (
    SELECT DISTINCT regexp_replace(national_id, '[ -]', '', 'g') AS national_id, holder_id
    FROM account_holders
    WHERE holder_id IS NOT NULL AND regexp_full_match(regexp_replace(national_id, '[ -]', '', 'g'), '[0-9]{8}')
) GROUP BY national_id HAVING count(*) >= 2
