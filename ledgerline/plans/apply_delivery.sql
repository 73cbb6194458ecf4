-- apply_delivery: reference SQL (DuckDB) over the input tables.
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
parsed_customers AS (
SELECT
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
       f[2] AS first_name,
       f[3] AS last_name,
       f[4] AS national_id,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[5] AS DATE) END AS birth_date,
       f[6] AS city,
       file_name, line_no, f, len(raw) AS n_fields, text
FROM fields
WHERE prefix(file_name, 'customers_') AND line_no <> 1 AND text <> ''),
delivered_customers AS (
    SELECT * EXCLUDE (file_name, line_no, f, n_fields, text)
    FROM (
        SELECT * FROM parsed_customers
        WHERE (length(text) - length(replace(text, '"', ''))) % 2 = 0 AND n_fields = 6 AND customer_id IS NOT NULL
          AND (f[1] IS NULL) = (customer_id IS NULL)
          AND (f[5] IS NULL) = (birth_date IS NULL)
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
),
bronze_customers AS (
    SELECT * FROM delivered_customers
    UNION ALL
    SELECT holder_id, first_name, last_name, national_id, birth_date, city FROM account_holders
    WHERE holder_id IS NULL OR holder_id NOT IN (SELECT customer_id FROM delivered_customers)
),
parsed_accounts AS (
SELECT
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS account_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS customer_id,
       f[3] AS account_type,
       CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS opened_date,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS balance,
       file_name, line_no, f, len(raw) AS n_fields, text
FROM fields
WHERE prefix(file_name, 'accounts_') AND line_no <> 1 AND text <> ''),
delivered_accounts AS (
    SELECT * EXCLUDE (file_name, line_no, f, n_fields, text)
    FROM (
        SELECT * FROM parsed_accounts
        WHERE (length(text) - length(replace(text, '"', ''))) % 2 = 0 AND n_fields = 5 AND account_id IS NOT NULL
          AND (f[1] IS NULL) = (account_id IS NULL)
          AND (f[2] IS NULL) = (customer_id IS NULL)
          AND (f[4] IS NULL) = (opened_date IS NULL)
          AND (f[5] IS NULL) = (balance IS NULL)
    )
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_name DESC, line_no DESC) = 1
),
bronze_accounts AS (
    SELECT * FROM delivered_accounts
    UNION ALL
    SELECT account_id, holder_id, account_type, opened_date, balance FROM accounts
    WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM delivered_accounts)
),
parsed_transactions AS (
SELECT
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS account_id,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS transaction_date,
       f[4] AS transaction_type,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS amount,
       file_name, line_no, f, len(raw) AS n_fields, text
FROM fields
WHERE prefix(file_name, 'transactions_drop_') AND line_no <> 1 AND text <> ''),
delivered_transactions AS (
    SELECT * EXCLUDE (file_name, line_no, f, n_fields, text)
    FROM (
        SELECT * FROM parsed_transactions
        WHERE (length(text) - length(replace(text, '"', ''))) % 2 = 0 AND n_fields = 5 AND transaction_id IS NOT NULL
          AND (f[1] IS NULL) = (transaction_id IS NULL)
          AND (f[2] IS NULL) = (account_id IS NULL)
          AND (f[3] IS NULL) = (transaction_date IS NULL)
          AND (f[5] IS NULL) = (amount IS NULL)
    )
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1
),
bronze_transactions AS (
    SELECT * FROM delivered_transactions
    UNION ALL
    SELECT movement_id, account_id, transaction_date, transaction_type, amount FROM deduped
    WHERE movement_id IS NULL OR movement_id NOT IN (SELECT transaction_id FROM delivered_transactions)
),
silver AS (
    SELECT m.transaction_id AS transaction_id, h.customer_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM bronze_transactions m
    JOIN bronze_accounts a ON m.account_id = a.account_id
    JOIN bronze_customers h ON a.customer_id = h.customer_id
    WHERE m.transaction_id IS NOT NULL AND a.account_id IS NOT NULL AND h.customer_id IS NOT NULL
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
