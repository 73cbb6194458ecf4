-- late_arrivals_report: reference SQL (DuckDB) over the input tables.
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', transaction_date, CAST(arrived_at AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', transaction_date, CAST(arrived_at AS DATE))) AS INTEGER) AS max_delay_days,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM movements GROUP BY file_name
