WITH
-- include hooks
-- include work_items
d AS (SELECT date_trunc('day', max(received_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM raw_hooks)
SELECT assignee_id, source, site, item_id, item_key, title, status, coalesce(updated_at, created_at) AS changed_at
FROM unified, d
WHERE NOT is_deleted AND assignee_id IS NOT NULL
  AND coalesce(updated_at, created_at) >= d.as_of - INTERVAL 1 DAY AND coalesce(updated_at, created_at) < d.as_of
