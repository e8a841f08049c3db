WITH
-- include hooks
newest AS (SELECT max(received_at AT TIME ZONE 'UTC') AS as_of FROM raw_hooks),
changes AS (
    SELECT hook_id, lower(trim(json_extract_string(j, '$.organization.login'))) AS git_org,
           json_extract_string(j, '$.pull_request.base.repo.name') AS repo,
           try_cast(json_extract_string(j, '$.number') AS BIGINT) AS pr_number,
           lower(json_extract_string(j, '$.pull_request.state')) AS state,
           lower(trim(json_extract_string(j, '$.pull_request.user.login'))) AS login,
           try_cast(json_extract_string(j, '$.pull_request.updated_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
           list_transform(coalesce(json_extract_string(j, '$.pull_request.requested_reviewers[*].login'), []),
                          lambda x: lower(trim(x))) AS reviewers
    FROM routed WHERE route = 'pull_request'
),
usable AS (
    SELECT c.* FROM changes c, newest n
    WHERE git_org IS NOT NULL AND repo IS NOT NULL AND pr_number IS NOT NULL AND updated_at <= n.as_of
    QUALIFY row_number() OVER (PARTITION BY git_org, repo, pr_number, updated_at ORDER BY hook_id DESC) = 1
),
last AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY git_org, repo, pr_number ORDER BY updated_at DESC) = 1
),
waiting AS (
    SELECT DISTINCT git_org, repo, pr_number, login, unnest(reviewers) AS reviewer FROM last WHERE state = 'open'
),
since AS (
    SELECT w.*, (SELECT min(u.updated_at) FROM usable u
                 WHERE u.git_org = w.git_org AND u.repo = w.repo AND u.pr_number = w.pr_number
                   AND u.updated_at > coalesce((
                       SELECT max(b.updated_at) FROM usable b
                       WHERE b.git_org = w.git_org AND b.repo = w.repo AND b.pr_number = w.pr_number
                         AND NOT list_contains(b.reviewers, w.reviewer)), TIMESTAMP '0001-01-01')) AS waiting_since
    FROM waiting w WHERE w.reviewer <> ''
)
SELECT reviewer, git_org, repo, pr_number, login, waiting_since,
       CAST(floor((epoch_us(n.as_of) - epoch_us(waiting_since)) / 1000000) AS BIGINT) AS wait_s
FROM since, newest n
