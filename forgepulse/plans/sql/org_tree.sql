WITH RECURSIVE
-- include org
kids AS (
    SELECT n.tenant, n.parent AS key, list(n.key ORDER BY n.pos) AS children
    FROM nodes n JOIN reach r USING (tenant, key) WHERE n.key <> 1 GROUP BY n.tenant, n.parent
)
SELECT n.tenant, n.key, n.name AS label, n.userid AS data, CAST(r.depth AS INTEGER) AS depth, r.path,
       coalesce(k.children, CAST([] AS BIGINT[])) AS children
FROM nodes n JOIN reach r USING (tenant, key) LEFT JOIN kids k USING (tenant, key)
