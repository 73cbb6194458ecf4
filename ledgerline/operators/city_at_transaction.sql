-- city_at_transaction: each movement with its customer's city on that day.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY movement_id
            ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     account_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_type DESC NULLS LAST) AS rn
        FROM movements WHERE movement_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT m.movement_id, o.holder_id, m.transaction_date, m.amount,
       CASE WHEN e.change_seq IS NULL THEN h.city WHEN e.op <> 'D' THEN e.city END AS city, e.change_seq
FROM latest m
JOIN (SELECT DISTINCT account_id, holder_id FROM accounts WHERE holder_id IS NOT NULL) o USING (account_id)
LEFT JOIN LATERAL (
    SELECT u.change_seq, u.op, u.city FROM holder_updates u
    WHERE u.holder_id = o.holder_id AND u.changed_at < m.transaction_date + INTERVAL 1 DAY
    ORDER BY u.change_seq DESC LIMIT 1) e ON true
LEFT JOIN (SELECT holder_id, min(city) AS city FROM account_holders GROUP BY holder_id HAVING count(DISTINCT city) = 1) h
    ON h.holder_id = o.holder_id
WHERE m.transaction_date IS NOT NULL
