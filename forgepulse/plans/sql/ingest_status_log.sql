SELECT response_id, lower(trim(split_part(owner, '@', -1))) AS tenant_id,
       'GET-' || CASE kind WHEN 'repositories' THEN 'REPO' WHEN 'members' THEN 'DEV' WHEN 'organizations' THEN 'ORG'
                           WHEN 'pull_requests' THEN 'PR' WHEN 'jira_users' THEN 'JIRAUSER' WHEN 'hooks' THEN 'HOOK'
                           WHEN 'file' THEN 'FILE' WHEN 'branch_protection' THEN 'PROTECTION' ELSE upper(kind) END
           || '-FAIL-' || substr(org, 1, 20) AS status,
       CASE WHEN body IS NULL OR body = '' THEN '' WHEN length(body) > 1999 THEN substr(body, 1, 1998) ELSE body END
           AS message,
       fetched_at AT TIME ZONE 'UTC' AS logged_at
FROM api_responses
WHERE status_code <> 200 AND NOT (status_code = 404 AND kind IN ('file', 'branch_protection', 'hooks'))
