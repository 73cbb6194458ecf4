-- users_without_access: reference SQL (DuckDB) over the input tables.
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
),
users AS (SELECT user_name FROM directory_users),
members AS (
    SELECT DISTINCT g.group_name, g.user_name FROM group_members g
    WHERE g.user_name IN (SELECT user_name FROM users)
),
held AS (
    SELECT u.user_name, c.privilege, c.object_type, c.object_name, 'direct' AS via
    FROM current_grants c JOIN users u ON c.principal = u.user_name
    UNION ALL
    SELECT m.user_name, c.privilege, c.object_type, c.object_name, m.group_name AS via
    FROM current_grants c JOIN members m ON c.principal = m.group_name
),
entitlements AS (
    SELECT * FROM held
    UNION ALL
    SELECT user_name, NULL, NULL, NULL, NULL FROM users
    WHERE user_name NOT IN (SELECT user_name FROM held)
)
SELECT u.user_name, (SELECT count(DISTINCT group_name) FROM group_members g WHERE g.user_name = u.user_name) AS groups
FROM directory_users u
WHERE u.active AND u.user_name NOT IN (SELECT user_name FROM entitlements WHERE privilege IS NOT NULL)
