-- account_statements: every account and month since its opening balance.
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
, months AS (
    SELECT account_id, opening_balance, CAST(unnest(generate_series(
        date_trunc('month', balance_date), (SELECT date_trunc('month', max(transaction_date)) FROM movements), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM opening WHERE opening_balance IS NOT NULL
), sums AS (
    SELECT n.account_id, n.month, n.opening_balance,
           coalesce(sum(amount) FILTER (kind = 'deposito'), 0) AS deposits,
           coalesce(sum(amount) FILTER (kind = 'retiro'), 0) AS withdrawals,
           coalesce(sum(amount) FILTER (kind = 'transferencia'), 0) AS transfers
    FROM months n LEFT JOIN booked b ON b.account_id = n.account_id AND date_trunc('month', b.transaction_date) = n.month
    GROUP BY ALL
), closed AS (
    SELECT *, CAST(opening_balance AS DECIMAL(18, 2))
              + sum(deposits - withdrawals - transfers) OVER (PARTITION BY account_id ORDER BY month) AS closing
    FROM sums
)
SELECT account_id, month, CAST(closing - deposits + withdrawals + transfers AS DOUBLE) AS opening_balance,
       CAST(deposits AS DOUBLE) AS deposits, CAST(withdrawals AS DOUBLE) AS withdrawals,
       CAST(transfers AS DOUBLE) AS transfers, CAST(closing AS DOUBLE) AS closing_balance
FROM closed
