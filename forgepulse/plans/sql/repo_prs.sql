WITH
-- include pr_events
done AS (SELECT 1)
SELECT git_org, repo, pr_number, action, state, event_ts, login, title, url, source FROM pr_events
QUALIFY row_number() OVER (PARTITION BY git_org, repo, pr_number
                           ORDER BY event_ts DESC, CASE WHEN source = 'hook' THEN 0 ELSE 1 END, action) = 1
