WITH
-- include pr_events
done AS (SELECT 1)
SELECT source, id, git_org, repo, pr_number, login, state, admitted FROM adm
