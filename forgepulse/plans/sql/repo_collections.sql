WITH r AS (
    SELECT DISTINCT lower(trim(owner)) AS owner, lower(trim(git_org)) AS git_org, lower(trim(collection)) AS collection,
           repo
    FROM repo_collections
)
SELECT owner, git_org, collection, list(repo ORDER BY repo) AS repos, CAST(count(*) AS INTEGER) AS n
FROM r GROUP BY owner, git_org, collection
