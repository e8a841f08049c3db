WITH
-- include pr_events
done AS (SELECT 1)
SELECT git_org, CAST(event_ts AS DATE) AS day, count(DISTINCT login) AS active FROM pr_events GROUP BY ALL
