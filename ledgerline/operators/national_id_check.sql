-- national_id_check: reference SQL (DuckDB) over the input tables.
SELECT holder_id, national_id,
       coalesce(regexp_full_match(national_id, '[0-9]{8}'), false) AS is_valid,
       CASE WHEN regexp_full_match(regexp_replace(national_id, '[ -]', '', 'g'), '[0-9]{8}')
            THEN regexp_replace(national_id, '[ -]', '', 'g') END AS repaired
FROM (SELECT DISTINCT holder_id, national_id FROM account_holders WHERE holder_id IS NOT NULL)
