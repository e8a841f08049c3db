WITH
-- include users
-- include roles
-- include members
done AS (SELECT 1)
SELECT * FROM flags
