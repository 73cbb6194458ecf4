-- linked_customer_groups: reference SQL (DuckDB) over the input tables.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT holder_id, regexp_replace(national_id, '[ -]', '', 'g') AS nid
    FROM account_holders
    WHERE holder_id IS NOT NULL AND regexp_full_match(regexp_replace(national_id, '[ -]', '', 'g'), '[0-9]{8}')
),
edges AS (
    SELECT DISTINCT a.holder_id AS src, b.holder_id AS dst FROM pairs a JOIN pairs b USING (nid)
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
nodes AS (SELECT DISTINCT holder_id FROM account_holders WHERE holder_id IS NOT NULL),
labels AS (
    SELECT n.holder_id, coalesce(min(r.dst), n.holder_id) AS group_id
    FROM nodes n LEFT JOIN reach r ON r.src = n.holder_id GROUP BY n.holder_id
)
SELECT holder_id, least(holder_id, group_id) AS group_id, count(*) OVER (PARTITION BY least(holder_id, group_id)) AS group_size
FROM labels
