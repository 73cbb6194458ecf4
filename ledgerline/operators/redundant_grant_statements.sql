-- redundant_grant_statements: reference SQL (DuckDB) over the input tables.
SELECT seq, principal, privilege, object_type, object_name,
       CASE WHEN action = 'GRANT' THEN 'regrant' ELSE 'noop_revoke' END AS kind
FROM (
    SELECT seq, upper(trim(action)) AS action, principal, privilege, object_type, object_name,
           lag(upper(trim(action))) OVER (PARTITION BY principal, privilege, object_type, object_name ORDER BY seq) AS prev
    FROM grant_log
)
WHERE (action = 'GRANT' AND prev = 'GRANT') OR (action = 'REVOKE' AND (prev IS NULL OR prev <> 'GRANT'))
