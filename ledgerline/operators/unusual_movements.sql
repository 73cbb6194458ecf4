-- unusual_movements: movements above five times the account's mean of the 90 days before.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
)
, usable AS (
    SELECT * FROM latest WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
), usual AS (
    SELECT *, count(*) OVER before AS earlier_movements,
           CAST(sum(CAST(amount AS DECIMAL(18, 2))) OVER before AS DOUBLE) / count(*) OVER before AS usual_amount
    FROM usable
    WINDOW before AS (PARTITION BY account_id ORDER BY transaction_date
                      RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT movement_id, account_id, transaction_date, amount, earlier_movements, usual_amount, amount / usual_amount AS ratio
FROM usual WHERE earlier_movements >= 10 AND usual_amount > 0 AND amount > 5 * usual_amount
