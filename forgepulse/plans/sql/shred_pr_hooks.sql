WITH
-- include hooks
done AS (SELECT 1)
SELECT hook_id, received_at,
       lower(trim(json_extract_string(j, '$.organization.login'))) AS git_org,
       json_extract_string(j, '$.pull_request.base.repo.name') AS repo,
       CASE WHEN json_type(j, '$.number') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.number') AS BIGINT)
            WHEN json_type(j, '$.number') = 'DOUBLE'
                 AND CAST(json_extract(j, '$.number') AS DOUBLE) = floor(CAST(json_extract(j, '$.number') AS DOUBLE))
                THEN CAST(CAST(json_extract(j, '$.number') AS DOUBLE) AS BIGINT)
            WHEN json_type(j, '$.number') = 'VARCHAR' THEN try_cast(json_extract_string(j, '$.number') AS BIGINT)
       END AS pr_number,
       lower(json_extract_string(j, '$.action')) AS action,
       lower(json_extract_string(j, '$.pull_request.state')) AS state,
       lower(trim(json_extract_string(j, '$.pull_request.user.login'))) AS login,
       try_cast(json_extract_string(j, '$.pull_request.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       json_extract_string(j, '$.pull_request.title') AS title,
       json_extract_string(j, '$.pull_request.body') AS body,
       json_extract_string(j, '$.pull_request.url') AS url,
       json_extract_string(j, '$.pull_request.user.avatar_url') AS avatar_url,
       json_extract_string(j, '$.pull_request.user.url') AS user_url,
       json_extract_string(j, '$.pull_request.base.repo.full_name') AS repo_full_name,
       json_extract_string(j, '$.pull_request.base.repo.description') AS repo_description,
       json_extract_string(j, '$.pull_request.base.repo.teams_url') AS teams_url,
       CAST(json_extract(j, '$.pull_request._links') AS VARCHAR) AS links
FROM routed WHERE route = 'pull_request'
