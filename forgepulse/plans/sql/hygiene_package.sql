WITH
-- include hygiene
pkg AS (
    SELECT git_org, repo_id, status_code = 200 AS has_pkg,
           CASE WHEN status_code = 200 AND json_valid(trim(text)) AND json_type(trim(text)) = 'OBJECT'
                     AND json_type(trim(text), '$.scripts') = 'OBJECT' THEN trim(text) END AS doc
    FROM decoded WHERE file = 'package.json'
),
flags AS (
    SELECT r.git_org, r.repo_id, coalesce(p.has_pkg, false) AS has_package_json,
           coalesce(p.has_pkg, false) AND p.doc IS NOT NULL AS has_scripts, p.doc
    FROM repos r LEFT JOIN pkg p USING (git_org, repo_id)
)
SELECT git_org, repo_id, has_package_json, has_scripts,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.lint') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.lint') <> '', false) END AS has_script_lint,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.prettier') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.prettier') <> '', false) END AS has_script_prettier,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.eslint') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.eslint') <> '', false) END AS has_script_eslint,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.tslint') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.tslint') <> '', false) END AS has_script_tslint,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.test') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.test') <> '', false) END AS has_script_test,
       CASE WHEN has_scripts THEN coalesce(json_type(doc, '$.scripts.commitmsg') = 'VARCHAR'
                                           AND json_extract_string(doc, '$.scripts.commitmsg') <> '', false) END AS has_script_commitmsg
FROM flags
