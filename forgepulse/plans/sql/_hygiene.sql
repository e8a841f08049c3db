repos AS (
-- include ingest_repos_rows
),
files AS (
    SELECT lower(trim(org)) AS git_org, repo, path, status_code, body, fetched_at, response_id
    FROM api_responses WHERE kind = 'file' AND status_code IN (200, 404)
),
answers AS (
    SELECT r.git_org, r.repo_id, f.status_code, f.body,
           CASE WHEN f.path LIKE '%/contents/CODEOWNERS' THEN 'CODEOWNERS'
                WHEN f.path LIKE '%/contents/package.json' THEN 'package.json'
                WHEN f.path LIKE '%/contents/.travis.yml' THEN '.travis.yml' END AS file
    FROM repos r JOIN files f ON f.git_org = r.git_org AND f.repo = r.repo
    WHERE f.path LIKE '%/contents/CODEOWNERS' OR f.path LIKE '%/contents/package.json'
       OR f.path LIKE '%/contents/.travis.yml'
    QUALIFY row_number() OVER (PARTITION BY r.git_org, r.repo_id, file ORDER BY f.fetched_at DESC, f.response_id DESC) = 1
),
decoded AS (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN
                  try(decode(from_base64(regexp_replace(json_extract_string(body, '$.content'), '\s', '', 'g')))) END
                  AS text
    FROM answers
),
