WITH
-- include open_close
-- include work_items
people AS (
    SELECT email, git_user_name, jira_user_name, boards_user_name FROM users
    WHERE coalesce(trim(git_user_name), '') <> '' OR coalesce(trim(jira_user_name), '') <> ''
),
recent AS (
    SELECT o.* FROM open_close o, report_day d WHERE o.event_ts >= d.as_of - INTERVAL 7 DAY AND o.event_ts < d.as_of
),
prs AS (
    SELECT p.email, count(DISTINCT (r.git_org, r.repo, r.pr_number)) AS prs
    FROM people p JOIN recent r ON r.login = lower(p.git_user_name) GROUP BY p.email
),
changed AS (
    SELECT u.* FROM unified u, report_day d
    WHERE coalesce(u.updated_at, u.created_at) >= d.as_of - INTERVAL 7 DAY AND coalesce(u.updated_at, u.created_at) < d.as_of
),
names AS (
    SELECT DISTINCT email, assignee_id FROM (
        SELECT email, trim(jira_user_name) AS assignee_id FROM people
        UNION ALL SELECT email, boards_user_name FROM people
    ) WHERE assignee_id IS NOT NULL
),
items AS (
    SELECT n.email, count(DISTINCT (c.source, c.site, c.item_id)) AS items
    FROM names n JOIN changed c USING (assignee_id) GROUP BY n.email
)
SELECT p.email, p.git_user_name, coalesce(prs.prs, 0) AS prs, coalesce(items.items, 0) AS items
FROM people p LEFT JOIN prs USING (email) LEFT JOIN items USING (email)
