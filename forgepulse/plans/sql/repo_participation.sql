WITH
-- include open_close
win AS (
    SELECT o.* FROM open_close o, report_day d
    WHERE o.event_ts >= d.as_of - INTERVAL 30 DAY AND o.event_ts < d.as_of
)
SELECT git_org, login, repo, count(DISTINCT pr_number) AS ctr FROM win GROUP BY git_org, login, repo
