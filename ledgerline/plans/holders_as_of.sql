-- holders_as_of: reference SQL (DuckDB) over the input tables.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY holder_id ORDER BY change_seq DESC) AS rn
        FROM holder_updates WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    ) WHERE rn = 1
)
SELECT holder_id, first_name, last_name, national_id, birth_date, city, change_seq FROM latest WHERE op = 'U'
