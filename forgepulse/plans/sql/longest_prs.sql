WITH
-- include open_close
opened AS (SELECT git_org, repo, pr_number, event_ts AS opened_at, login FROM open_close WHERE action = 'opened'),
closed AS (
    SELECT o.git_org, o.repo, o.pr_number, o.event_ts AS closed_at FROM open_close o, report_day d
    WHERE o.action = 'closed' AND o.source = 'hook' AND o.event_ts >= d.as_of - INTERVAL 1 DAY AND o.event_ts < d.as_of
),
both_ AS (
    SELECT o.git_org, o.repo, o.pr_number, o.login, o.opened_at, c.closed_at,
           CAST(floor((epoch_us(c.closed_at) - epoch_us(o.opened_at)) / 1000000) AS BIGINT) AS duration_s
    FROM opened o JOIN closed c USING (git_org, repo, pr_number)
    WHERE c.closed_at >= o.opened_at
)
SELECT *, CAST(row_number() OVER (PARTITION BY git_org ORDER BY duration_s DESC, repo, pr_number) AS INTEGER) AS rank
FROM both_
