WITH
-- include open_close
ev AS (SELECT git_org, repo, pr_number, login, CAST(event_ts AS DATE) AS day FROM open_close),
spans AS (SELECT unnest([1, 7, 30]) AS days),
dates AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM ev), (SELECT max(day) FROM ev), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT e.git_org, d.day, CAST(s.days AS INTEGER) AS days, count(DISTINCT e.login) AS developers,
       count(DISTINCT e.repo) AS repos, count(DISTINCT (e.repo, e.pr_number)) AS prs
FROM dates d CROSS JOIN spans s JOIN ev e ON e.day <= d.day AND e.day > d.day - s.days
GROUP BY e.git_org, d.day, s.days
