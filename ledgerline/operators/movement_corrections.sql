-- movement_corrections: movements whose last delivery differs from the first.
WITH versions AS (
    SELECT *, row_number() OVER up AS nth, count(*) OVER (PARTITION BY movement_id) AS deliveries
    FROM (SELECT DISTINCT * FROM movements WHERE movement_id IS NOT NULL)
    WINDOW up AS (PARTITION BY movement_id ORDER BY arrived_at NULLS FIRST, file_name NULLS FIRST,
                  transaction_date NULLS FIRST, account_id NULLS FIRST, amount NULLS FIRST, transaction_type NULLS FIRST)
)
SELECT movement_id, n.deliveries, o.amount AS old_amount, n.amount AS new_amount,
       o.account_id IS DISTINCT FROM n.account_id AS account_changed,
       o.transaction_date IS DISTINCT FROM n.transaction_date AS date_changed,
       o.transaction_type IS DISTINCT FROM n.transaction_type AS type_changed, n.arrived_at AS corrected_at
FROM versions o JOIN versions n USING (movement_id)
WHERE o.nth = 1 AND n.nth = n.deliveries
  AND (o.account_id, o.transaction_date, o.transaction_type, o.amount)
      IS DISTINCT FROM (n.account_id, n.transaction_date, n.transaction_type, n.amount)
