WITH
-- include open_close
win AS (
    SELECT o.* FROM open_close o, report_day d
    WHERE o.event_ts >= d.as_of - INTERVAL 1 DAY AND o.event_ts < d.as_of
),
ranked AS (
    SELECT git_org, repo, pr_number, action, event_ts, login,
           CAST(row_number() OVER (PARTITION BY git_org, repo ORDER BY event_ts DESC, pr_number, action) AS INTEGER)
               AS rank
    FROM win
)
SELECT * FROM ranked WHERE rank <= 10
