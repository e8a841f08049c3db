WITH RECURSIVE
-- include open_close
-- include org
team AS (SELECT DISTINCT tenant, ancestor AS manager, descendant FROM closure),
names AS (SELECT email AS descendant, lower(git_user_name) AS login FROM users WHERE git_user_name IS NOT NULL),
recent AS (
    SELECT o.login, o.git_org, o.repo, o.pr_number FROM open_close o, report_day d
    WHERE o.event_ts >= d.as_of - INTERVAL 7 DAY AND o.event_ts < d.as_of
),
sizes AS (SELECT tenant, manager, count(*) AS team_size FROM team GROUP BY ALL),
act AS (
    SELECT t.tenant, t.manager, count(DISTINCT t.descendant) AS active
    FROM team t JOIN names n USING (descendant)
    WHERE n.login IN (SELECT login FROM recent) GROUP BY ALL
),
prs AS (
    SELECT t.tenant, t.manager, count(DISTINCT (r.git_org, r.repo, r.pr_number)) AS prs
    FROM team t JOIN names n USING (descendant) JOIN recent r ON r.login = n.login GROUP BY ALL
)
SELECT s.tenant, s.manager, s.team_size, coalesce(a.active, 0) AS active, coalesce(p.prs, 0) AS prs
FROM sizes s LEFT JOIN act a USING (tenant, manager) LEFT JOIN prs p USING (tenant, manager)
