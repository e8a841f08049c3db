-- include pr_events
-- include users
git_names AS (
    SELECT lower(git_user_name) AS login, display_name FROM users WHERE git_user_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(git_user_name) ORDER BY last_updated DESC, email) = 1
),
oc_rows AS (
    SELECT * FROM pr_events WHERE action IN ('opened', 'closed')
    QUALIFY row_number() OVER (
        PARTITION BY git_org, repo, pr_number, action
        ORDER BY CASE WHEN action = 'opened' THEN epoch_us(event_ts) ELSE -epoch_us(event_ts) END,
                 CASE WHEN source = 'hook' THEN 0 ELSE 1 END, login) = 1
),
open_close AS (
    SELECT o.git_org, o.repo, o.pr_number, o.action, o.event_ts, o.login,
           CASE WHEN trim(coalesce(g.display_name, '')) <> '' THEN g.display_name ELSE o.login END AS display_name,
           o.source
    FROM oc_rows o LEFT JOIN git_names g ON g.login = o.login
),
report_day AS (
    SELECT date_trunc('day', max(received_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM raw_hooks
),
