WITH
-- include hooks
done AS (SELECT 1)
SELECT hook_id, received_at, route,
       CASE route WHEN 'jira' THEN json_extract_string(j, '$.webhookEvent')
                  WHEN 'boards' THEN json_extract_string(j, '$.eventType')
                  WHEN 'pull_request' THEN json_extract_string(j, '$.action') END AS event
FROM routed
