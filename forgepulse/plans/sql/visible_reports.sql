WITH RECURSIVE
-- include users
-- include org
-- include members
-- include reports
vis AS (
    SELECT viewer, report_id, min(p) AS p FROM (
        SELECT author AS viewer, report_id, 1 AS p FROM reports
        UNION ALL
        SELECT c.ancestor, r.report_id, 2 FROM reports r JOIN closure c ON c.tenant = r.tenant AND c.descendant = r.author
        UNION ALL
        SELECT f.email, r.report_id, 3 FROM reports r JOIN flags f ON f.tenant = r.tenant AND f.is_msr_admin
    ) GROUP BY viewer, report_id
)
SELECT viewer, report_id, CASE p WHEN 1 THEN 'author' WHEN 2 THEN 'manager' ELSE 'admin' END AS reason FROM vis
