SELECT DISTINCT kudos_id, lower(trim(tenant)) AS tenant, lower(trim(git_org)) AS git_org,
       lower(trim(sender)) AS sender, lower(trim(target)) AS target, message, sent_at AT TIME ZONE 'UTC' AS sent_at
FROM kudos
