-- metric_cube: reference SQL (DuckDB) over the input tables.
WITH silver AS (
    SELECT m.movement_id AS transaction_id, h.holder_id AS customer_id,
           h.first_name || ' ' || h.last_name AS full_name, h.national_id,
           a.account_id, a.account_type, m.transaction_date, m.transaction_type, m.amount, h.city
    FROM movements m
    JOIN accounts a ON m.account_id = a.account_id
    JOIN account_holders h ON a.holder_id = h.holder_id
    WHERE m.movement_id IS NOT NULL AND a.account_id IS NOT NULL AND h.holder_id IS NOT NULL
),
gold AS (
    SELECT customer_id, full_name, city,
           CAST(count(transaction_id) AS INTEGER) AS transaction_count,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
           CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) / count(amount) AS avg_amount
    FROM silver
    GROUP BY customer_id, full_name, city
),
segmented AS (
    SELECT *,
           CASE WHEN total_amount >= 1000 THEN 'Alto valor' WHEN total_amount >= 500 THEN 'Valor medio' ELSE 'Valor base' END AS value_segment,
           CASE WHEN transaction_count >= 3 THEN 'Alta' WHEN transaction_count = 2 THEN 'Media' ELSE 'Baja' END AS activity_band,
           CASE WHEN avg_amount >= 500 THEN 'Ticket alto' WHEN avg_amount >= 250 THEN 'Ticket medio' ELSE 'Ticket bajo' END AS ticket_band
    FROM gold
)
SELECT 'customer_id' AS dimension, CAST(customer_id AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY customer_id
UNION ALL
SELECT 'full_name' AS dimension, CAST(full_name AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY full_name
UNION ALL
SELECT 'city' AS dimension, CAST(city AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY city
UNION ALL
SELECT 'value_segment' AS dimension, CAST(value_segment AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY value_segment
UNION ALL
SELECT 'activity_band' AS dimension, CAST(activity_band AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY activity_band
UNION ALL
SELECT 'ticket_band' AS dimension, CAST(ticket_band AS VARCHAR) AS value, count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(total_amount) / count(DISTINCT customer_id) END AS amount_per_customer,
       avg(avg_amount) AS avg_ticket FROM segmented GROUP BY ticket_band
