WITH
-- include users
-- include roles
done AS (SELECT 1)
SELECT h.tenant, h.email, h.role, u.display_name FROM held h LEFT JOIN users u USING (email)
