WITH RECURSIVE
-- include org
ids AS (
    SELECT tenant, employee AS id FROM edges UNION SELECT tenant, manager FROM edges WHERE manager IS NOT NULL
)
SELECT tenant, id AS head, id AS member, 0 AS depth FROM ids
UNION ALL
SELECT tenant, ancestor, descendant, depth FROM closure
