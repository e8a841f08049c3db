WITH
-- include pr_events
done AS (SELECT 1)
SELECT * FROM pr_events
