WITH RECURSIVE
-- include org
done AS (SELECT 1)
SELECT * FROM edges
