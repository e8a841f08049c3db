-- include roles
charts AS (
    SELECT lower(trim(c.tenant)) AS tenant, c.saved_by, c.saved_at AT TIME ZONE 'UTC' AS saved_at, c.chart_json
    FROM org_charts c
    JOIN held h ON h.tenant = lower(trim(c.tenant)) AND h.email = lower(trim(c.saved_by)) AND h.role = 'Admin'
    QUALIFY row_number() OVER (PARTITION BY lower(trim(c.tenant)) ORDER BY c.saved_at DESC, c.chart_json DESC) = 1
),
chart_arrays AS (
    SELECT tenant, CAST(json_extract(chart_json, '$.nodeDataArray') AS JSON[]) AS arr
    FROM charts WHERE json_valid(chart_json) AND json_type(chart_json, '$.nodeDataArray') = 'ARRAY'
),
chart_elems AS (
    SELECT tenant, unnest(arr) AS n, unnest(range(len(arr))) AS pos FROM chart_arrays
),
nodes AS (
    SELECT tenant, try_cast(json_extract_string(n, '$.key') AS BIGINT) AS key, CAST(pos AS INTEGER) AS pos,
           json_extract_string(n, '$.name') AS name,
           nullif(lower(trim(json_extract_string(n, '$.userid'))), '') AS userid,
           try_cast(json_extract_string(n, '$.parent') AS BIGINT) AS parent
    FROM chart_elems
    WHERE try_cast(json_extract_string(n, '$.key') AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, try_cast(json_extract_string(n, '$.key') AS BIGINT) ORDER BY pos) = 1
),
reach(tenant, key, depth, path, manager, carry) AS (
    SELECT tenant, key, 0, [key], CAST(NULL AS VARCHAR), userid FROM nodes WHERE key = 1
    UNION ALL
    SELECT n.tenant, n.key, r.depth + 1, list_append(r.path, n.key), r.carry, coalesce(n.userid, r.carry)
    FROM nodes n JOIN reach r ON n.tenant = r.tenant AND n.parent = r.key
    WHERE n.key <> 1
),
edges AS (
    SELECT n.tenant, n.userid AS employee, r.manager
    FROM nodes n JOIN reach r USING (tenant, key)
    WHERE n.userid IS NOT NULL AND n.key <> 1
    QUALIFY row_number() OVER (PARTITION BY n.tenant, n.userid ORDER BY n.key) = 1
),
chain(tenant, ancestor, descendant, depth, seen) AS (
    SELECT tenant, manager, employee, 1, [employee, manager] FROM edges
    WHERE manager IS NOT NULL AND manager <> employee
    UNION ALL
    SELECT c.tenant, e.manager, c.descendant, c.depth + 1, list_append(c.seen, e.manager)
    FROM chain c JOIN edges e ON e.tenant = c.tenant AND e.employee = c.ancestor
    WHERE e.manager IS NOT NULL AND e.manager <> e.employee AND NOT list_contains(c.seen, e.manager)
),
closure AS (SELECT tenant, ancestor, descendant, CAST(min(depth) AS INTEGER) AS depth FROM chain GROUP BY ALL),
