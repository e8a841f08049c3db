WITH
-- include open_close
win AS (
    SELECT o.* FROM open_close o, report_day d
    WHERE o.event_ts >= d.as_of - INTERVAL 1 DAY AND o.event_ts < d.as_of
),
agg AS (SELECT git_org, repo, count(DISTINCT pr_number) AS ctr FROM win GROUP BY git_org, repo)
SELECT git_org, repo, ctr, CAST(row_number() OVER (PARTITION BY git_org ORDER BY ctr DESC, repo) AS INTEGER) AS rank
FROM agg
