WITH
-- include hooks
-- include work_items
bounds AS (
    SELECT CAST(min(updated_at) AS DATE) AS lo, CAST(max(updated_at) AS DATE) AS hi FROM jira WHERE updated_at IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
rows_ AS (
    SELECT * FROM jira
    WHERE site IS NOT NULL AND item_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL
),
state AS (
    SELECT d.day, r.site, r.item_id, r.status, r.event
    FROM days d JOIN rows_ r ON r.updated_at < d.day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY d.day, r.site, r.item_id ORDER BY r.updated_at DESC, r.hook_id DESC) = 1
)
SELECT site, day, status, count(*) AS ctr FROM state WHERE event <> 'jira:issue_deleted' GROUP BY site, day, status
