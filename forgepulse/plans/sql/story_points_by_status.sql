WITH
-- include hooks
-- include work_items
done AS (SELECT 1)
SELECT site, project, status, count(*) AS issues, coalesce(sum(story_points), 0.0) AS points,
       count(*) FILTER (WHERE story_points IS NULL) AS unestimated
FROM jira_items WHERE NOT is_deleted GROUP BY site, project, status
