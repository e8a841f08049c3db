WITH RECURSIVE
-- include org
-- include users
-- include members
links AS (
-- include ingest_org_links_rows
),
repos AS (
-- include ingest_repos_rows
),
paged AS (
    SELECT DISTINCT lower(trim(org)) AS git_org FROM api_responses
    WHERE kind = 'pull_requests' AND status_code = 200 AND json_valid(body)
      AND json_array_length(body, '$.data.viewer.organization.repository.pullRequests.nodes') > 0
),
covered AS (
    SELECT lower(trim(org)) AS git_org,
           status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 AS ok
    FROM api_responses WHERE kind = 'hooks'
    QUALIFY row_number() OVER (PARTITION BY lower(trim(org)) ORDER BY fetched_at DESC, response_id DESC) = 1
),
named AS (
    SELECT tenant FROM links UNION SELECT org FROM tenants UNION SELECT tenant FROM held UNION SELECT tenant FROM charts
),
counted AS (
    SELECT t.tenant,
           (SELECT count(*) FROM links l WHERE l.tenant = t.tenant) AS git_orgs,
           (SELECT count(*) FROM links l WHERE l.tenant = t.tenant AND l.git_org IN (SELECT git_org FROM repos)
            AND l.git_org IN (SELECT git_org FROM paged)) AS hydrated_orgs,
           (SELECT count(*) FROM links l JOIN covered c ON c.git_org = l.git_org AND c.ok WHERE l.tenant = t.tenant)
               AS hooked_orgs,
           (SELECT count(DISTINCT email) FROM tenants m WHERE m.org = t.tenant) AS members,
           (SELECT count(DISTINCT m.email) FROM tenants m JOIN users u ON u.email = m.email WHERE m.org = t.tenant
            AND coalesce(u.git_user_name, u.jira_user_name, u.boards_user_name) IS NOT NULL) AS connected,
           (SELECT count(DISTINCT email) FROM held h WHERE h.tenant = t.tenant AND h.role = 'Admin') AS admins,
           EXISTS (SELECT 1 FROM charts c WHERE c.tenant = t.tenant AND json_valid(c.chart_json)
                   AND json_array_length(c.chart_json, '$.nodeDataArray') > 0) AS has_chart
    FROM named t
)
SELECT *, CASE WHEN git_orgs = 0 THEN 'link' WHEN hydrated_orgs < git_orgs THEN 'hydrate' WHEN members = 0 THEN 'login'
               WHEN connected = 0 THEN 'connect' WHEN admins = 0 THEN 'admin' WHEN NOT has_chart THEN 'chart' END
       AS next_step
FROM counted
