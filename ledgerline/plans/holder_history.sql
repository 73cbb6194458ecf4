-- holder_history: reference SQL (DuckDB) over the input tables.
SELECT holder_id, change_seq, first_name, last_name, national_id, birth_date, city,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY holder_id ORDER BY change_seq) AS valid_to
    FROM (SELECT DISTINCT * FROM holder_updates)
) WHERE op = 'U'
