WITH
-- include pr_events
links AS (
-- include ingest_org_links_rows
),
repos AS (
-- include ingest_repos_rows
),
orgs AS (SELECT DISTINCT lower(git_org) AS git_org FROM links),
repo_keys AS (SELECT DISTINCT lower(git_org) AS git_org, repo FROM repos)
SELECT 'org' AS kind, git_org, CAST(NULL AS VARCHAR) AS repo FROM orgs
WHERE git_org NOT IN (SELECT git_org FROM repo_keys)
UNION ALL
SELECT 'repo', k.git_org, k.repo FROM repo_keys k
WHERE NOT EXISTS (SELECT 1 FROM pr_events e WHERE e.git_org = k.git_org AND e.repo = k.repo)
