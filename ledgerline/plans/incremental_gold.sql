-- incremental_gold: reference SQL (DuckDB) over the input tables.
WITH deduped AS (
    SELECT movement_id, account_id, transaction_date, transaction_type, amount, file_name, arrived_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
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
),
delivered AS (
    SELECT * FROM (
        SELECT c.file_name, c.line_no,
               CASE WHEN regexp_full_match(f.f[1], '[+-]?[0-9]+') THEN TRY_CAST(f.f[1] AS BIGINT) END AS movement_id,
               CASE WHEN regexp_full_match(f.f[2], '[+-]?[0-9]+') THEN TRY_CAST(f.f[2] AS BIGINT) END AS account_id,
               CASE WHEN regexp_full_match(f.f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f.f[3] AS DATE) END AS transaction_date,
               f.f[4] AS transaction_type,
               CASE WHEN regexp_full_match(f.f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f.f[5] AS DOUBLE) END AS amount
        FROM checked c JOIN fields f USING (file_name, line_no)
        WHERE c.kind = 'transactions' AND NOT c.is_header AND NOT c.is_blank AND c.reason IS NULL
    ) QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
    SELECT movement_id, account_id, transaction_date, transaction_type, amount, 'movements' AS origin
    FROM deduped WHERE movement_id NOT IN (SELECT movement_id FROM delivered)
    UNION ALL
    SELECT movement_id, account_id, transaction_date, transaction_type, amount, 'landing' FROM delivered
),
silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM merged m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
gold AS (
    SELECT customer_id, full_name, city,
           CAST(count(transaction_id) AS INTEGER) AS transaction_count,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) / count(amount) AS avg_amount
    FROM silver
    GROUP BY customer_id, full_name, city
)
SELECT * FROM gold
