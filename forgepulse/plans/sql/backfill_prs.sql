WITH
-- include pr_events
done AS (SELECT 1)
SELECT response_id, pos, git_org, repo, pr_number, node_id, state, action, title, body, url, created_at, login,
       avatar_url, user_url
FROM backfill
