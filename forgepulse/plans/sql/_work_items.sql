jira AS (
    SELECT hook_id, received_at, json_extract_string(j, '$.webhookEvent') AS event,
           nullif(split_part(regexp_replace(json_extract_string(j, '$.issue.self'), '^https://', ''), '.', 1), '')
               AS site,
           CASE WHEN json_type(j, '$.issue.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.issue.id') AS BIGINT)
                WHEN json_type(j, '$.issue.id') = 'VARCHAR' THEN try_cast(json_extract_string(j, '$.issue.id') AS BIGINT)
           END AS item_id,
           json_extract_string(j, '$.issue.key') AS item_key,
           json_extract_string(j, '$.issue.fields.summary') AS title,
           json_extract_string(j, '$.issue.fields.summary') AS summary,
           json_extract_string(j, '$.issue.fields.priority.name') AS priority,
           json_extract_string(j, '$.issue.fields.status.name') AS status,
           json_extract_string(j, '$.issue.fields.issuetype.name') AS issue_type,
           json_extract_string(j, '$.issue.fields.project.name') AS project,
           CASE WHEN json_type(j, '$.issue.fields.customfield_10721') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN CAST(json_extract(j, '$.issue.fields.customfield_10721') AS DOUBLE)
                WHEN json_type(j, '$.issue.fields.customfield_10721') = 'VARCHAR'
                    THEN try_cast(json_extract_string(j, '$.issue.fields.customfield_10721') AS DOUBLE)
           END AS story_points,
           json_extract_string(j, '$.issue.fields.assignee.displayName') AS assignee,
           trim(json_extract_string(j, '$.issue.fields.assignee.accountId')) AS assignee_id,
           json_extract_string(j, '$.issue.fields.assignee.avatarUrls."48x48"') AS assignee_avatar_url,
           json_extract_string(j, '$.issue.fields.reporter.displayName') AS reporter,
           json_extract_string(j, '$.issue.fields.reporter.avatarUrls."48x48"') AS reporter_avatar_url,
           try_cast(json_extract_string(j, '$.issue.fields.created') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
           try_cast(json_extract_string(j, '$.issue.fields.updated') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at
    FROM routed WHERE route = 'jira'
),
boards AS (
    SELECT hook_id, received_at, json_extract_string(j, '$.eventType') AS event,
           nullif(regexp_extract(json_extract_string(j, '$.resourceContainers.account.baseUrl'),
                                 '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/+([^/?#]+)', 1), '') AS site,
           CASE WHEN json_type(j, '$.resource.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.resource.id') AS BIGINT)
                WHEN json_type(j, '$.resource.id') = 'VARCHAR' THEN try_cast(json_extract_string(j, '$.resource.id') AS BIGINT)
           END AS item_id,
           json_extract_string(j, '$.eventType') = 'workitem.created' AS created
    , j FROM routed WHERE route = 'boards'
),
boards_rows AS (
    SELECT hook_id, received_at, event, site, item_id,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.TeamProject"') END AS item_key,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.Title"') END AS title,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."Microsoft.VSTS.Common.Priority"') END
               AS priority,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.State"') END AS status,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.WorkItemType"') END AS issue_type,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.TeamProject"') END AS project,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.AssignedTo"') END AS assignee,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.AssignedTo"') END AS assignee_id,
           CASE WHEN created THEN json_extract_string(j, '$.resource.fields."System.CreatedBy"') END AS reporter,
           CASE WHEN created THEN try_cast(json_extract_string(j, '$.resource.fields."System.CreatedDate"') AS TIMESTAMPTZ)
                                  AT TIME ZONE 'UTC' END AS created_at,
           CASE WHEN NOT created THEN try_cast(json_extract_string(j, '$.resource.revisedDate') AS TIMESTAMPTZ)
                                      AT TIME ZONE 'UTC' END AS updated_at,
           CASE WHEN NOT created THEN event = 'workitem.deleted' END AS is_deleted
    FROM boards
),
jira_items AS (
    SELECT 'jira' AS source, site, item_id, item_key, title, summary, priority, status, issue_type, project,
           story_points, assignee, assignee_id, assignee_avatar_url, reporter, reporter_avatar_url, created_at,
           updated_at, event = 'jira:issue_deleted' AS is_deleted, hook_id
    FROM jira WHERE item_id IS NOT NULL AND site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, item_id ORDER BY updated_at DESC NULLS LAST, hook_id DESC) = 1
),
b_ver AS (
    SELECT *, (coalesce(epoch_us(coalesce(updated_at, created_at)), -9223372036854775807), hook_id) AS ver
    FROM boards_rows WHERE item_id IS NOT NULL AND site IS NOT NULL
),
boards_items AS (
    SELECT 'boards' AS source, site, item_id,
           arg_max(item_key, ver) FILTER (WHERE item_key IS NOT NULL) AS item_key,
           arg_max(title, ver) FILTER (WHERE title IS NOT NULL) AS title,
           arg_max(status, ver) FILTER (WHERE status IS NOT NULL) AS status,
           arg_max(priority, ver) FILTER (WHERE priority IS NOT NULL) AS priority,
           arg_max(issue_type, ver) FILTER (WHERE issue_type IS NOT NULL) AS issue_type,
           arg_max(project, ver) FILTER (WHERE project IS NOT NULL) AS project,
           arg_max(assignee, ver) FILTER (WHERE assignee IS NOT NULL) AS assignee,
           arg_max(assignee_id, ver) FILTER (WHERE assignee_id IS NOT NULL) AS assignee_id,
           arg_max(reporter, ver) FILTER (WHERE reporter IS NOT NULL) AS reporter,
           arg_max(created_at, ver) FILTER (WHERE created_at IS NOT NULL) AS created_at,
           max(updated_at) AS updated_at,
           coalesce(arg_max(is_deleted, ver) FILTER (WHERE is_deleted IS NOT NULL), false) AS is_deleted,
           max(hook_id) AS hook_id
    FROM b_ver GROUP BY site, item_id
),
unified AS (
    SELECT source, site, item_id, item_key, title, status, priority, issue_type, project, story_points, assignee,
           assignee_id, reporter, created_at, updated_at, is_deleted, hook_id FROM jira_items
    UNION ALL
    SELECT source, site, item_id, item_key, title, status, priority, issue_type, project, CAST(NULL AS DOUBLE),
           assignee, assignee_id, reporter, created_at, updated_at, is_deleted, hook_id FROM boards_items
),
