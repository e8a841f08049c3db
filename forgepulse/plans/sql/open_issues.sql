WITH
-- include hooks
-- include work_items
done AS (SELECT 1)
SELECT site, item_id, assignee_id, assignee, summary, status, created_at, updated_at
FROM jira_items WHERE NOT is_deleted AND status IN ('In Progress', 'To Do') AND assignee_id IS NOT NULL
