WITH
-- include open_close
opened AS (
    SELECT o.*, d.as_of FROM open_close o, report_day d
    WHERE o.action = 'opened' AND o.event_ts < d.as_of - INTERVAL 14 DAY
),
closed AS (
    SELECT o.git_org, o.repo, o.pr_number FROM open_close o, report_day d
    WHERE o.action = 'closed' AND o.event_ts < d.as_of
)
SELECT git_org, repo, pr_number, login, event_ts AS opened_at,
       CAST(floor((epoch_us(as_of) - epoch_us(event_ts)) / 86400000000) AS INTEGER) AS age_days
FROM opened o
WHERE NOT EXISTS (SELECT 1 FROM closed c WHERE c.git_org = o.git_org AND c.repo = o.repo AND c.pr_number = o.pr_number)
