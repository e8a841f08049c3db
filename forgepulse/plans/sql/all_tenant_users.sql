WITH
-- include users
-- include roles
-- include members
done AS (SELECT 1)
SELECT t.org AS tenant, t.email, u.display_name, u.photo, u.git_user_name, u.email IS NOT NULL AS has_profile
FROM tenants t LEFT JOIN users u USING (email)
