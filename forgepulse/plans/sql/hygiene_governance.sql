WITH
-- include hygiene
prot AS (
    SELECT r.git_org, r.repo_id, a.status_code, a.body
    FROM repos r JOIN api_responses a ON lower(trim(a.org)) = r.git_org AND a.repo = r.repo
    WHERE a.kind = 'branch_protection'
    QUALIFY row_number() OVER (PARTITION BY r.git_org, r.repo_id ORDER BY a.fetched_at DESC, a.response_id DESC) = 1
)
SELECT r.git_org, r.repo_id, r.repo, coalesce(o.status_code = 200, false) AS has_code_owners,
       CASE WHEN p.status_code = 200 THEN true
            WHEN p.status_code = 404 AND json_valid(p.body) AND json_extract_string(p.body, '$.message') = 'Branch not protected'
                THEN false END AS has_branch_protection
FROM repos r
LEFT JOIN decoded o ON o.git_org = r.git_org AND o.repo_id = r.repo_id AND o.file = 'CODEOWNERS'
LEFT JOIN prot p ON p.git_org = r.git_org AND p.repo_id = r.repo_id
