WITH RECURSIVE
-- include org
done AS (SELECT 1)
SELECT n.tenant, n.key, n.pos, n.name, n.userid, n.parent,
       EXISTS (SELECT 1 FROM reach r WHERE r.tenant = n.tenant AND r.key = n.key) AS reachable
FROM nodes n
