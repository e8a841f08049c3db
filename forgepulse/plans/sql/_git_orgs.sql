grants AS (
    SELECT grant_id, lower(trim(email)) AS email, granted_at AT TIME ZONE 'UTC' AS granted_at,
           CAST(orgs_json AS JSON[]) AS arr
    FROM org_grants WHERE json_valid(orgs_json) AND json_type(orgs_json) = 'ARRAY'
),
grant_elems AS (SELECT grant_id, email, granted_at, unnest(arr) AS e FROM grants),
grant_orgs AS (
    SELECT grant_id, email, granted_at,
           CASE json_type(e)
               WHEN 'OBJECT' THEN coalesce(nullif(regexp_extract(regexp_replace(json_extract_string(e, '$.url'),
                                                                                '[?#].*$', ''), '([^/]+)/*$', 1), ''),
                                           json_extract_string(e, '$.name'))
               WHEN 'VARCHAR' THEN json_extract_string(e, '$') END AS org_raw,
           CASE json_type(e) WHEN 'OBJECT' THEN json_extract_string(e, '$.name')
                             WHEN 'VARCHAR' THEN json_extract_string(e, '$') END AS name_raw
    FROM grant_elems
),
git_orgs AS (
    SELECT email, lower(trim(org_raw)) AS org, coalesce(name_raw, org_raw) AS display_name, 'git' AS org_type
    FROM grant_orgs WHERE coalesce(lower(trim(org_raw)), '') <> ''
    QUALIFY row_number() OVER (PARTITION BY email, lower(trim(org_raw)) ORDER BY granted_at DESC, grant_id DESC) = 1
),
