keyed AS (
    SELECT r.*,
           CASE r.route
               WHEN 'pull_request' THEN
                   coalesce(lower(trim(json_extract_string(j, '$.organization.login'))), '') <> ''
                   AND coalesce(trim(json_extract_string(j, '$.pull_request.base.repo.name')), '') <> ''
                   AND (json_type(j, '$.number') IN ('UBIGINT', 'BIGINT')
                        OR (json_type(j, '$.number') = 'DOUBLE'
                            AND CAST(json_extract(j, '$.number') AS DOUBLE)
                                = floor(CAST(json_extract(j, '$.number') AS DOUBLE)))
                        OR (json_type(j, '$.number') = 'VARCHAR'
                            AND try_cast(json_extract_string(j, '$.number') AS BIGINT) IS NOT NULL))
               WHEN 'jira' THEN
                   (json_type(j, '$.issue.id') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(j, '$.issue.id') = 'VARCHAR'
                        AND try_cast(json_extract_string(j, '$.issue.id') AS BIGINT) IS NOT NULL))
                   AND nullif(split_part(regexp_replace(json_extract_string(j, '$.issue.self'), '^https://', ''), '.', 1),
                              '') IS NOT NULL
               WHEN 'boards' THEN
                   (json_type(j, '$.resource.id') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(j, '$.resource.id') = 'VARCHAR'
                        AND try_cast(json_extract_string(j, '$.resource.id') AS BIGINT) IS NOT NULL))
                   AND nullif(regexp_extract(json_extract_string(j, '$.resourceContainers.account.baseUrl'),
                                             '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/+([^/?#]+)', 1), '') IS NOT NULL
           END AS has_key
    FROM routed r
),
ledger AS (
    SELECT hook_id, received_at, route, message,
           CASE WHEN route = 'unknown' THEN 'skipped' WHEN route = 'malformed' THEN 'rejected'
                WHEN coalesce(has_key, false) THEN 'applied' ELSE 'rejected' END AS outcome,
           CASE WHEN route = 'unknown' THEN 'no known sender'
                WHEN route = 'malformed' THEN 'body is not a JSON object'
                WHEN coalesce(has_key, false) THEN NULL
                WHEN route = 'pull_request' THEN 'pull request without org, repository or number'
                WHEN route = 'jira' THEN 'issue without id or site'
                ELSE 'work item without id or account URL' END AS reason
    FROM keyed
),
