-- overdraft_periods: balances of every single day, and the runs of days below zero.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
), opening AS (
    SELECT DISTINCT account_id, balance_date, opening_balance FROM opening_balances o
    WHERE opening_balance IS NOT NULL
      AND balance_date = (SELECT max(balance_date) FROM opening_balances x WHERE x.account_id = o.account_id)
), booked AS (
    SELECT account_id, transaction_date AS day, sum(CASE lower(trim(transaction_type)) WHEN 'deposito' THEN 1
               WHEN 'retiro' THEN -1 WHEN 'transferencia' THEN -1 END * CAST(amount AS DECIMAL(18, 4))) AS net
    FROM latest GROUP BY ALL
), calendar AS (
    SELECT account_id, opening_balance, balance_date, CAST(unnest(generate_series(
        balance_date, (SELECT max(transaction_date) FROM movements), INTERVAL 1 DAY)) AS DATE) AS day
    FROM opening
), balances AS (
    SELECT c.account_id, c.day, round(CAST(opening_balance AS DECIMAL(18, 4))
               + coalesce(sum(net) FILTER (c.day > balance_date) OVER (PARTITION BY c.account_id ORDER BY c.day), 0), 2) AS balance
    FROM calendar c LEFT JOIN booked b ON b.account_id = c.account_id AND b.day = c.day
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run
    FROM balances WHERE balance < 0
)
SELECT account_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       CAST(min(balance) AS DOUBLE) AS lowest_balance, CAST(-sum(balance) AS DOUBLE) AS interest_base,
       max(day) = (SELECT max(transaction_date) FROM movements) AS is_open
FROM runs GROUP BY account_id, run
