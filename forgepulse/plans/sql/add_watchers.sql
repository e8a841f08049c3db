SELECT lower(trim(tenant)) AS tenant, lower(trim(git_org)) AS git_org, lower(trim(watcher)) AS watcher,
       lower(trim(target)) AS target, min(set_at AT TIME ZONE 'UTC') AS first_set_at
FROM watchers GROUP BY ALL
