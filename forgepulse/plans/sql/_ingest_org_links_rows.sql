WITH pages AS (
    SELECT org, CAST(json_extract(body, '$.data.viewer.organizations.nodes') AS JSON[]) AS nodes
    FROM api_responses
    WHERE kind = 'organizations' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.viewer.organizations.nodes') = 'ARRAY'
),
n AS (
    SELECT lower(trim(org)) AS tenant,
           lower(trim(regexp_extract(regexp_replace(json_extract_string(n, '$.url'), '[?#].*$', ''), '([^/]+)/*$', 1)))
               AS git_org
    FROM (SELECT org, unnest(nodes) AS n FROM pages)
)
SELECT DISTINCT tenant, git_org FROM n WHERE git_org IS NOT NULL AND git_org <> ''
