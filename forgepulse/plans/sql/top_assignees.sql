WITH
-- include hooks
-- include work_items
-- include users
d AS (SELECT date_trunc('day', max(received_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM raw_hooks),
kept AS (
    SELECT u.* FROM unified u, d
    WHERE assignee_id IS NOT NULL AND coalesce(updated_at, created_at) >= d.as_of - INTERVAL 1 DAY
      AND coalesce(updated_at, created_at) < d.as_of
),
agg AS (
    SELECT source, site, assignee_id, count(*) AS ctr,
           arg_max(assignee, (epoch_us(coalesce(updated_at, created_at)), hook_id)) AS assignee
    FROM kept GROUP BY source, site, assignee_id
),
who AS (
    SELECT source, assignee_id, min(email) AS email FROM (
        SELECT 'jira' AS source, jira_user_name AS assignee_id, email FROM users WHERE jira_user_name IS NOT NULL
        UNION ALL
        SELECT 'boards', boards_user_name, email FROM users WHERE boards_user_name IS NOT NULL
    ) GROUP BY source, assignee_id
)
SELECT a.source, a.site, a.assignee_id, a.assignee, w.email, a.ctr,
       CAST(row_number() OVER (PARTITION BY a.source, a.site ORDER BY a.ctr DESC, a.assignee_id) AS INTEGER) AS rank
FROM agg a LEFT JOIN who w USING (source, assignee_id)
