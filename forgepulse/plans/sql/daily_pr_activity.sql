WITH
-- include open_close
win AS (
    SELECT o.* FROM open_close o, report_day d
    WHERE o.event_ts >= d.as_of - INTERVAL 1 DAY AND o.event_ts < d.as_of
),
agg AS (
    SELECT git_org, CAST(event_ts AS DATE) AS day, CASE WHEN action = 'opened' THEN 'open' ELSE 'closed' END AS state,
           count(*) AS ctr
    FROM win GROUP BY ALL
)
SELECT git_org, day, state, ctr, strftime(day, '%b %-d %Y') AS label FROM agg
