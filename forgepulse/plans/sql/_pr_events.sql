-- include hooks
pr_hook AS (
    SELECT hook_id, received_at, sha256(message) AS msg,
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
           json_extract_string(j, '$.pull_request.user.url') AS user_url
    FROM routed WHERE route = 'pull_request'
),
bf_pages AS (
    SELECT response_id, org, repo, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CAST(json_extract(body, '$.data.viewer.organization.repository.pullRequests.nodes') AS JSON[]) AS nodes
    FROM api_responses
    WHERE kind = 'pull_requests' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.viewer.organization.repository.pullRequests.nodes') = 'ARRAY'
),
bf_nodes AS (
    SELECT response_id, org, repo, fetched_at, unnest(nodes) AS n, unnest(range(len(nodes))) AS pos FROM bf_pages
),
backfill AS (
    SELECT response_id, CAST(pos AS INTEGER) AS pos, lower(trim(org)) AS git_org, repo,
           try_cast(nullif(regexp_extract(json_extract_string(n, '$.url'), '/pull/([0-9]+)', 1), '') AS BIGINT)
               AS pr_number,
           json_extract_string(n, '$.id') AS node_id,
           lower(json_extract_string(n, '$.state')) AS state,
           CASE WHEN lower(coalesce(json_extract_string(n, '$.action'), json_extract_string(n, '$.state'))) = 'open'
                THEN 'opened'
                ELSE lower(coalesce(json_extract_string(n, '$.action'), json_extract_string(n, '$.state'))) END AS action,
           json_extract_string(n, '$.title') AS title,
           json_extract_string(n, '$.body') AS body,
           json_extract_string(n, '$.url') AS url,
           try_cast(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
           lower(trim(json_extract_string(n, '$.author.login'))) AS login,
           json_extract_string(n, '$.author.avatarUrl') AS avatar_url,
           json_extract_string(n, '$.author.url') AS user_url,
           fetched_at
    FROM bf_nodes
),
cands AS (
    SELECT 'hook' AS source, hook_id AS id, git_org, repo, pr_number, action, state, login, created_at, title, body,
           url, avatar_url, user_url, received_at, CAST(NULL AS TIMESTAMP) AS fetched_at, msg
    FROM pr_hook
    UNION ALL
    SELECT 'backfill', response_id * 1000 + pos, git_org, repo, pr_number, action, state, login, created_at, title,
           body, url, avatar_url, user_url, CAST(NULL AS TIMESTAMP), fetched_at, NULL
    FROM backfill
),
adm AS (
    SELECT *, coalesce(login IS NOT NULL AND trim(login) <> ''
                       AND NOT starts_with(lower(trim(login)), 'greenkeep')
                       AND NOT starts_with(lower(trim(login)), 'semantic-release-bot')
                       AND lower(state) IN ('open', 'closed', 'commit'), false) AS admitted
    FROM cands
),
hook_first AS (
    SELECT * FROM adm WHERE source = 'hook' AND admitted
    QUALIFY row_number() OVER (PARTITION BY msg ORDER BY received_at, id) = 1
),
evs AS (
    SELECT *, CASE WHEN action = 'opened' OR source = 'backfill' THEN created_at ELSE received_at END AS event_ts
    FROM (SELECT * FROM hook_first UNION ALL SELECT * FROM adm WHERE source = 'backfill' AND admitted)
),
pr_events AS (
    SELECT git_org, repo, pr_number, action, event_ts, state, login, created_at, title,
           CASE WHEN body IS NULL OR body = '' THEN ' ' WHEN length(body) > 1999 THEN substr(body, 1, 1998)
                ELSE body END AS body,
           url, avatar_url, user_url, source
    FROM evs
    WHERE git_org IS NOT NULL AND repo IS NOT NULL AND pr_number IS NOT NULL AND action IS NOT NULL
      AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY git_org, repo, pr_number, action, event_ts
        ORDER BY CASE WHEN source = 'hook' THEN 0 ELSE 1 END,
                 CASE WHEN source = 'hook' THEN epoch_us(received_at) ELSE -epoch_us(fetched_at) END,
                 CASE WHEN source = 'hook' THEN id ELSE -id END) = 1
),
