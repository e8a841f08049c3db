WITH
-- include users
done AS (SELECT 1)
SELECT * FROM users
