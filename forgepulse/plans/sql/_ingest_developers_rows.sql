WITH pages AS (
    SELECT response_id, org, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CAST(json_extract(body, '$.data.organization.membersWithRole.nodes') AS JSON[]) AS nodes
    FROM api_responses
    WHERE kind = 'members' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.organization.membersWithRole.nodes') = 'ARRAY'
),
n AS (
    SELECT response_id, fetched_at, lower(trim(org)) AS git_org,
           nullif(lower(trim(json_extract_string(n, '$.login'))), '') AS login,
           json_extract_string(n, '$.name') AS name,
           nullif(lower(trim(json_extract_string(n, '$.email'))), '') AS email,
           json_extract_string(n, '$.avatarUrl') AS avatar_url
    FROM (SELECT response_id, org, fetched_at, unnest(nodes) AS n FROM pages)
)
SELECT git_org, login, name, email, avatar_url FROM n WHERE login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY git_org, login ORDER BY fetched_at DESC, response_id DESC) = 1
