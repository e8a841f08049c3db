hooks_d AS (
    SELECT hook_id, min(received_at AT TIME ZONE 'UTC') AS received_at, min(message) AS message
    FROM raw_hooks GROUP BY hook_id
),
parsed AS (
    SELECT hook_id, received_at, message,
           CASE WHEN message IS NOT NULL AND json_valid(message) AND json_type(message) = 'OBJECT'
                THEN message END AS j
    FROM hooks_d
),
routed AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN json_type(j, '$.webhookEvent') = 'VARCHAR' AND json_extract_string(j, '$.webhookEvent') <> ''
                    THEN 'jira'
                WHEN json_type(j, '$.subscriptionId') = 'VARCHAR' AND json_extract_string(j, '$.subscriptionId') <> ''
                    THEN 'boards'
                WHEN json_type(j, '$.pull_request') = 'OBJECT' AND json_type(j, '$.action') = 'VARCHAR'
                    THEN 'pull_request'
                ELSE 'unknown' END AS route
    FROM parsed
),
