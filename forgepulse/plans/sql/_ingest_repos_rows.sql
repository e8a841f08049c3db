WITH pages AS (
    SELECT response_id, org, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CAST(json_extract(body, '$.data.organization.repositories.nodes') AS JSON[]) AS nodes
    FROM api_responses
    WHERE kind = 'repositories' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.organization.repositories.nodes') = 'ARRAY'
),
n AS (SELECT response_id, org, fetched_at, unnest(nodes) AS n FROM pages)
SELECT lower(trim(org)) AS git_org, json_extract_string(n, '$.id') AS repo_id, json_extract_string(n, '$.name') AS repo,
       substr(json_extract_string(n, '$.description'), 1, 199) AS description,
       json_extract_string(n, '$.homepageUrl') AS home_page,
       CAST(try_cast(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS created_on,
       CAST(json_extract(n, '$.isArchived') AS BOOLEAN) AS is_archived,
       CAST(json_extract(n, '$.isDisabled') AS BOOLEAN) AS is_disabled
FROM n
WHERE json_extract_string(n, '$.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(org)), json_extract_string(n, '$.id')
                           ORDER BY fetched_at DESC, response_id DESC) = 1
