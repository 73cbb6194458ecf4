-- type_pivot_by_customer: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
)
SELECT customer_id,
       coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) = 'DEPOSITO'), 0) AS deposit_amount,
       coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) = 'RETIRO'), 0) AS withdrawal_amount,
       coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) = 'TRANSFERENCIA'), 0) AS transfer_amount,
       coalesce(sum(amount) FILTER (WHERE transaction_type IS NULL OR upper(trim(transaction_type)) NOT IN ('DEPOSITO', 'RETIRO', 'TRANSFERENCIA')), 0) AS other_amount
FROM silver GROUP BY customer_id
