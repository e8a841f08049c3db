WITH
-- include hooks
-- include work_items
done AS (SELECT 1)
SELECT hook_id, received_at, event, site, item_id, item_key, title, title AS summary, priority, status, issue_type,
       project, assignee, assignee_id, reporter, created_at, updated_at, is_deleted
FROM boards_rows
