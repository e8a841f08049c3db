rc AS (
    SELECT change_id, lower(trim(tenant)) AS tenant, CASE WHEN actor IS NOT NULL THEN lower(trim(actor)) END AS actor,
           lower(trim(email)) AS email, trim(role) AS role, lower(trim(op)) AS op,
           requested_at AT TIME ZONE 'UTC' AS requested_at,
           coalesce(lower(trim(tenant)), '') <> '' AND coalesce(lower(trim(email)), '') <> ''
               AND coalesce(trim(role), '') <> '' AS valid
    FROM role_changes
),
prov_last AS (
    SELECT * FROM rc WHERE actor IS NULL AND valid
    QUALIFY row_number() OVER (PARTITION BY tenant, email, role ORDER BY requested_at DESC, change_id DESC) = 1
),
prov_admins AS (SELECT tenant, email AS actor FROM prov_last WHERE op = 'grant' AND role = 'Admin'),
decided AS (
    SELECT rc.*,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN rc.actor IS NULL THEN 'provisioned'
                WHEN NOT EXISTS (SELECT 1 FROM prov_admins a WHERE a.tenant = rc.tenant AND a.actor = rc.actor)
                    THEN 'unauthorized'
                ELSE 'accepted' END AS decision
    FROM rc
),
held AS (
    SELECT tenant, email, role, requested_at AS granted_at
    FROM (SELECT * FROM decided WHERE decision IN ('provisioned', 'accepted')
          QUALIFY row_number() OVER (PARTITION BY tenant, email, role ORDER BY requested_at DESC, change_id DESC) = 1)
    WHERE op = 'grant'
),
