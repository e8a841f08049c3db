WITH d AS (
-- include ingest_developers_rows
)
SELECT git_org, login, name, email, avatar_url FROM d
