-- group_membership_report: reference SQL (DuckDB) over the input tables.
SELECT m.group_name, count(*) AS members,
       count(*) FILTER (WHERE u.user_name IS NULL) AS unknown_members,
       count(*) FILTER (WHERE NOT u.active) AS inactive_members
FROM (SELECT DISTINCT group_name, user_name FROM group_members) m
LEFT JOIN directory_users u ON m.user_name = u.user_name
GROUP BY m.group_name
