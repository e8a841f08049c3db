WITH pages AS (
    SELECT response_id, owner, path, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CAST(body AS JSON[]) AS users
    FROM api_responses
    WHERE kind = 'jira_users' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
u AS (
    SELECT response_id, fetched_at, lower(trim(owner)) AS owner_id,
           nullif(regexp_extract(path, 'site:([^/]*)', 1), '') AS site_id,
           nullif(trim(json_extract_string(u, '$.accountId')), '') AS account_id,
           json_extract_string(u, '$.displayName') AS display_name,
           CAST(json_extract(u, '$.avatarUrls') AS MAP(VARCHAR, VARCHAR)) AS avatar_urls,
           json_extract_string(u, '$.self') AS url
    FROM (SELECT *, unnest(users) AS u FROM pages)
)
SELECT owner_id, site_id, account_id, display_name, avatar_urls, url FROM u WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, site_id, account_id ORDER BY fetched_at DESC, response_id DESC) = 1
