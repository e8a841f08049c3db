WITH r AS (
-- include ingest_repos_rows
)
SELECT git_org, repo_id, repo, description, home_page, created_on FROM r
