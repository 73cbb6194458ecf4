-- revoke_stale_access: statements that end the access of inactive and unknown names.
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
), stale AS (
    SELECT name, CASE WHEN user_name IS NULL THEN 'unknown' ELSE 'inactive' END AS reason
    FROM (SELECT principal AS name FROM current_grants UNION SELECT user_name FROM group_members) n
    LEFT JOIN directory_users u ON u.user_name = n.name
    WHERE (u.user_name IS NULL OR NOT u.active) AND name NOT IN (SELECT group_name FROM group_members)
)
SELECT principal, privilege, object_type, object_name, CAST(NULL AS VARCHAR) AS group_name, reason,
       'REVOKE ' || privilege || ' ON ' || object_type || ' '
           || CASE object_type WHEN 'EXTERNAL LOCATION' THEN '`' || replace(object_name, '`', '``') || '`' ELSE object_name END
           || ' FROM `' || replace(principal, '`', '``') || '`' AS statement
FROM current_grants JOIN stale ON name = principal
UNION ALL
SELECT DISTINCT user_name, NULL, NULL, NULL, group_name, reason,
       'ALTER GROUP `' || replace(group_name, '`', '``') || '` DROP USER `' || replace(user_name, '`', '``') || '`'
FROM group_members JOIN stale ON name = user_name
