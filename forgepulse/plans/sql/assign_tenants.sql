WITH
-- include users
-- include roles
-- include members
done AS (SELECT 1)
SELECT email, org, org AS display_name, 'org' AS org_type FROM tenants
