-- late_movement_rows: reference SQL (DuckDB) over the input tables.
SELECT movement_id, account_id, customer_id, city_key, transaction_date, amount, file_name, arrived_at,
       delay_days, CASE WHEN transaction_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM (
    SELECT m.movement_id, m.account_id, h.holder_id AS customer_id, lower(trim(h.city)) AS city_key,
           m.transaction_date, m.amount, m.file_name, m.arrived_at,
           CAST(date_diff('day', m.transaction_date, CAST(m.arrived_at AS DATE)) AS INTEGER) AS delay_days
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
)
WHERE transaction_date IS NULL OR delay_days >= 8
