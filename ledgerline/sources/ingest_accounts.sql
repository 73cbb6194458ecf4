-- ingest_accounts: reference SQL (DuckDB) over the input tables.
WITH lines AS (
    SELECT file_name, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM landing_lines
),
split AS (
    SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]+|"")*"|[^,]*)', 1) AS raw
    FROM lines
),
fields AS (
    SELECT *, list_transform(raw, lambda f: CASE
                WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"')
                THEN nullif(replace(f[2:length(f) - 1], '""', '"'), '')
                ELSE nullif(f, '') END) AS f
    FROM split
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS account_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS customer_id,
       f[3] AS account_type,
       CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS opened_date,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS balance
FROM fields
WHERE prefix(file_name, 'accounts_') AND line_no <> 1 AND text <> ''
