-- landing_file_audit: reference SQL (DuckDB) over the input tables.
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
),
checked AS (
    SELECT file_name, line_no, line, text,
           CASE WHEN prefix(file_name, 'customers_') THEN 'customers'
                WHEN prefix(file_name, 'accounts_') THEN 'accounts'
                WHEN prefix(file_name, 'transactions_drop_') THEN 'transactions' END AS kind,
           line_no = 1 AS is_header,
           line_no <> 1 AND text = '' AS is_blank,
           CASE WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'customers_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN 'bad_quoting' WHEN len(raw) < 6 THEN 'too_few_fields' WHEN len(raw) > 6 THEN 'too_many_fields' WHEN f[1] IS NULL THEN 'null_key' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'bad_integer' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[5] AS DATE) END) IS NULL THEN 'bad_date' END WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'accounts_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN 'bad_quoting' WHEN len(raw) < 5 THEN 'too_few_fields' WHEN len(raw) > 5 THEN 'too_many_fields' WHEN f[1] IS NULL THEN 'null_key' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'bad_integer' WHEN f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END) IS NULL THEN 'bad_integer' WHEN f[4] IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END) IS NULL THEN 'bad_date' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END) IS NULL THEN 'bad_decimal' END WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'transactions_drop_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN 'bad_quoting' WHEN len(raw) < 5 THEN 'too_few_fields' WHEN len(raw) > 5 THEN 'too_many_fields' WHEN f[1] IS NULL THEN 'null_key' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'bad_integer' WHEN f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END) IS NULL THEN 'bad_integer' WHEN f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END) IS NULL THEN 'bad_date' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END) IS NULL THEN 'bad_decimal' END END AS reason,
           CASE WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'customers_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN NULL WHEN len(raw) < 6 THEN NULL WHEN len(raw) > 6 THEN NULL WHEN f[1] IS NULL THEN 'customer_id' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'customer_id' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[5] AS DATE) END) IS NULL THEN 'birth_date' END WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'accounts_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN NULL WHEN len(raw) < 5 THEN NULL WHEN len(raw) > 5 THEN NULL WHEN f[1] IS NULL THEN 'account_id' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'account_id' WHEN f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END) IS NULL THEN 'customer_id' WHEN f[4] IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END) IS NULL THEN 'opened_date' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END) IS NULL THEN 'balance' END WHEN line_no <> 1 AND text <> '' AND prefix(file_name, 'transactions_drop_') THEN CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN NULL WHEN len(raw) < 5 THEN NULL WHEN len(raw) > 5 THEN NULL WHEN f[1] IS NULL THEN 'transaction_id' WHEN f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'transaction_id' WHEN f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END) IS NULL THEN 'account_id' WHEN f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END) IS NULL THEN 'transaction_date' WHEN f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END) IS NULL THEN 'amount' END END AS field
    FROM fields
)
SELECT file_name, coalesce(any_value(kind), 'unknown') AS kind, count(*) AS lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) - 1 - count(*) FILTER (WHERE is_blank) - count(*) FILTER (WHERE reason IS NOT NULL) AS accepted_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
       bool_or(suffix(line, chr(13))) AS crlf,
       coalesce(bool_or(CASE WHEN is_header THEN
           CASE kind WHEN 'customers' THEN ltrim(text, chr(65279)) = 'customer_id,first_name,last_name,national_id,birth_date,city'
                     WHEN 'accounts' THEN ltrim(text, chr(65279)) = 'account_id,customer_id,account_type,opened_date,balance'
                     WHEN 'transactions' THEN ltrim(text, chr(65279)) = 'transaction_id,account_id,transaction_date,transaction_type,amount'
                     ELSE false END END), false) AS header_standard
FROM checked GROUP BY file_name
