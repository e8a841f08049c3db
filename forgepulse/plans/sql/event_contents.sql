WITH
-- include pr_events
numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_ts DESC, git_org, repo, pr_number, action) AS place FROM pr_events
)
SELECT (place - 1) // 100 + 1 AS page, max(event_ts) AS newest, min(event_ts) AS oldest, count(*) AS events,
       count(DISTINCT (git_org, repo)) AS repos
FROM numbered GROUP BY ALL
