WITH
-- include roles
done AS (SELECT 1)
SELECT * FROM held
