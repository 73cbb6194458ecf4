-- balance_reconciliation: stored balances against opening balances and movements.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
)
, opening AS (
    SELECT DISTINCT account_id, balance_date, opening_balance FROM opening_balances o
    WHERE balance_date = (SELECT max(balance_date) FROM opening_balances x WHERE x.account_id = o.account_id)
), booked AS (
    SELECT m.account_id, m.transaction_date, lower(trim(m.transaction_type)) AS kind, CAST(m.amount AS DECIMAL(18, 2)) AS amount
    FROM latest m JOIN opening o ON o.account_id = m.account_id AND m.transaction_date > o.balance_date
)
, net AS (
    SELECT account_id,
           sum(CASE kind WHEN 'deposito' THEN amount WHEN 'retiro' THEN -amount WHEN 'transferencia' THEN -amount END) AS net,
           count(*) FILTER (amount IS NULL OR kind IS NULL OR kind NOT IN ('deposito', 'retiro', 'transferencia')) AS unclear
    FROM booked GROUP BY account_id
), stored AS (
    SELECT DISTINCT account_id, CASE WHEN NOT isnan(balance) THEN balance END AS balance FROM accounts WHERE account_id IS NOT NULL
), found AS (
    SELECT s.account_id, s.balance, o.balance_date, o.opening_balance,
           CASE WHEN o.account_id IS NOT NULL THEN coalesce(n.net, 0) END AS net, coalesce(n.unclear, 0) AS unclear_movements
    FROM stored s LEFT JOIN opening o USING (account_id) LEFT JOIN net n USING (account_id)
), expected AS (
    SELECT *, CAST(opening_balance AS DECIMAL(18, 2)) + net AS expected FROM found
)
SELECT account_id, balance, balance_date, opening_balance, CAST(net AS DOUBLE) AS net_amount, unclear_movements,
       CAST(expected AS DOUBLE) AS expected_balance, CAST(CAST(balance AS DECIMAL(18, 2)) - expected AS DOUBLE) AS difference,
       CASE WHEN opening_balance IS NULL THEN 'no_opening' WHEN balance IS NULL THEN 'no_balance'
            WHEN CAST(balance AS DECIMAL(18, 2)) = expected THEN 'matched' ELSE 'differs' END AS status
FROM expected
