WITH
-- include users
-- include roles
-- include members
links AS (
-- include ingest_org_links_rows
),
developers AS (
-- include ingest_developers_rows
),
jira_users AS (
-- include ingest_jira_users_rows
),
people AS (SELECT *, nullif(lower(trim(display_name)), '') AS label FROM users),
found AS (
    SELECT u.email, 'git' AS kind, lower(trim(p.user_name)) AS name, 0 AS rank
    FROM people u JOIN norm_profiles p ON p.email = u.email AND p.provider = 'github' WHERE u.git_user_name IS NULL
    UNION ALL
    SELECT u.email, 'git', d.login, 1 FROM people u JOIN developers d ON d.email = u.email WHERE u.git_user_name IS NULL
    UNION ALL
    SELECT u.email, 'git', d.login, 2 FROM people u JOIN tenants t ON t.email = u.email JOIN links l ON l.tenant = t.org
    JOIN developers d ON d.git_org = l.git_org AND lower(trim(d.name)) = u.label WHERE u.git_user_name IS NULL
    UNION ALL
    SELECT u.email, 'jira', trim(p.id), 0
    FROM people u JOIN norm_profiles p ON p.email = u.email AND p.provider = 'atlassian' WHERE u.jira_user_name IS NULL
    UNION ALL
    SELECT u.email, 'jira', j.account_id, 2 FROM people u JOIN tenants t ON t.email = u.email
    JOIN tenants o ON o.org = t.org JOIN jira_users j ON j.owner_id = o.email AND lower(trim(j.display_name)) = u.label
    WHERE u.jira_user_name IS NULL
)
SELECT email, kind, name, CASE min(rank) WHEN 0 THEN 'sign_in' WHEN 1 THEN 'email' ELSE 'name' END AS evidence
FROM found
WHERE coalesce(trim(name), '') <> ''
  AND NOT (kind = 'git' AND name IN (SELECT git_user_name FROM users WHERE git_user_name IS NOT NULL))
  AND NOT (kind = 'jira' AND name IN (SELECT jira_user_name FROM users WHERE jira_user_name IS NOT NULL))
GROUP BY email, kind, name
