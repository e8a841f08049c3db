WITH
-- include users
-- include roles
-- include members
-- include git_orgs
links AS (
-- include ingest_org_links_rows
),
rows_ AS (
    SELECT email, org, org AS display_name, 'org' AS org_type, 0 AS pref FROM tenants
    UNION ALL
    SELECT email, org, display_name, org_type, 0 FROM git_orgs
    UNION ALL
    SELECT t.email, l.git_org, l.git_org, 'git', 1 FROM tenants t JOIN links l ON l.tenant = t.org
)
SELECT email, org, display_name, org_type FROM rows_
QUALIFY row_number() OVER (PARTITION BY email, org, org_type ORDER BY pref, display_name) = 1
