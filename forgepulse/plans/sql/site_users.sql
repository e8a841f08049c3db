WITH u AS (
-- include ingest_jira_users_rows
)
SELECT owner_id, site_id, account_id, display_name, url FROM u
