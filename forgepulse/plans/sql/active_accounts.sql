WITH
-- include users
d AS (SELECT date_trunc('day', max(signed_in_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM sign_ins),
jira AS (
    SELECT id AS account_id, max(signed_in_at) AS last_updated FROM norm_profiles
    WHERE provider = 'atlassian' AND coalesce(trim(id), '') <> '' GROUP BY id
),
both_ AS (
    SELECT 'user' AS kind, email AS id, last_updated FROM users_base
    UNION ALL
    SELECT 'jira', account_id, last_updated FROM jira
)
SELECT kind, id, last_updated, d.as_of - last_updated <= INTERVAL 7 DAY AS valid FROM both_, d
