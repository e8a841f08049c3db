WITH
-- include open_close
-- include work_items
-- include reports
worked AS (
    SELECT DISTINCT u.source, u.site, u.item_id, u.assignee_id, c.t
    FROM unified u JOIN (
        SELECT 'jira' AS source, site, item_id, date_trunc('month', coalesce(updated_at, created_at)) AS t FROM jira
        UNION SELECT 'boards', site, item_id, date_trunc('month', coalesce(updated_at, created_at)) FROM boards_rows
    ) c ON c.source = u.source AND c.site = u.site AND c.item_id = u.item_id
)
SELECT r.report_id, r.tenant, r.author, r.report_year, r.report_month, r.manager_status,
       (SELECT count(*) FROM open_close o WHERE o.login = u.git_user_name AND o.action = 'opened'
        AND year(o.event_ts) = r.report_year AND month(o.event_ts) = r.report_month) AS prs_opened,
       (SELECT count(*) FROM open_close o WHERE o.login = u.git_user_name AND o.action = 'closed'
        AND year(o.event_ts) = r.report_year AND month(o.event_ts) = r.report_month) AS prs_closed,
       (SELECT count(*) FROM worked w WHERE year(w.t) = r.report_year AND month(w.t) = r.report_month
        AND ((w.source = 'jira' AND w.assignee_id = u.jira_user_name)
             OR (w.source = 'boards' AND w.assignee_id = u.boards_user_name))) AS items
FROM reports r LEFT JOIN users u ON u.email = r.author
