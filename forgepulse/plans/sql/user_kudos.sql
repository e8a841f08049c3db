SELECT DISTINCT lower(trim(target)) AS target, kudos_id, lower(trim(sender)) AS sender, lower(trim(tenant)) AS tenant,
       lower(trim(git_org)) AS git_org, message, sent_at AT TIME ZONE 'UTC' AS sent_at
FROM kudos
