WITH
-- include reports
d AS (SELECT date_trunc('day', max(changed_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM report_changes),
pending AS (
    SELECT r.tenant, unnest(r.reviewers) AS reviewer, r.report_id, r.created_at, d.as_of
    FROM reports r, d WHERE r.manager_status IS NULL AND r.created_at < d.as_of
)
SELECT tenant, reviewer, count(DISTINCT report_id) AS pending, min(created_at) AS oldest_created_at,
       CAST(floor((epoch_us(max(as_of)) - epoch_us(min(created_at))) / 86400000000) AS INTEGER) AS max_age_days
FROM pending GROUP BY tenant, reviewer
