WITH
-- include reports
done AS (SELECT 1)
SELECT * FROM reports
