-- transfer_counterparties: every transfer paired with every candidate deposit.
WITH latest AS (
    SELECT *, lower(trim(transaction_type)) AS kind FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1 AND account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
), pairs AS (
    SELECT t.movement_id, d.movement_id AS deposit_id, d.account_id AS deposit_account_id,
           count(*) OVER (PARTITION BY t.movement_id) AS candidates, count(*) OVER (PARTITION BY d.movement_id) AS transfers
    FROM latest t JOIN latest d ON d.amount = t.amount AND d.account_id <> t.account_id
     AND d.transaction_date BETWEEN t.transaction_date AND t.transaction_date + 2
    WHERE t.kind = 'transferencia' AND d.kind = 'deposito'
)
SELECT t.movement_id, t.account_id, t.transaction_date, t.amount, count(p.movement_id) AS candidates,
       max(deposit_id) FILTER (candidates = 1 AND transfers = 1) AS deposit_id,
       max(deposit_account_id) FILTER (candidates = 1 AND transfers = 1) AS deposit_account_id
FROM latest t LEFT JOIN pairs p USING (movement_id)
WHERE t.kind = 'transferencia' GROUP BY ALL
