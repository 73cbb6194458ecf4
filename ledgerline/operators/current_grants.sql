-- current_grants: reference SQL (DuckDB) over the input tables.
WITH st AS (
    SELECT seq, upper(trim(action)) AS action, principal, privilege, object_type, object_name, logged_at
    FROM grant_log 
),
last AS (
    SELECT principal, privilege, object_type, object_name,
           arg_max(action, seq) AS last_action,
           max(CASE WHEN action = 'REVOKE' THEN seq END) AS last_revoke
    FROM st GROUP BY ALL
),
current_grants AS (
    SELECT s.principal, s.privilege, s.object_type, s.object_name,
           min(s.seq) AS granted_seq, arg_min(s.logged_at, s.seq) AS granted_at
    FROM st s JOIN last l
      ON s.principal = l.principal AND s.privilege = l.privilege
     AND s.object_type = l.object_type AND s.object_name = l.object_name
    WHERE l.last_action = 'GRANT' AND s.action = 'GRANT' AND (l.last_revoke IS NULL OR s.seq > l.last_revoke)
    GROUP BY ALL
)
SELECT * FROM current_grants
