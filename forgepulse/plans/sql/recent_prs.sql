WITH
-- include open_close
done AS (SELECT 1)
SELECT o.git_org, o.repo, o.pr_number, o.action, o.event_ts, o.login, o.display_name
FROM open_close o, report_day d
WHERE o.event_ts >= d.as_of - INTERVAL 1 DAY AND o.event_ts < d.as_of
