WITH r AS (SELECT DISTINCT report_id, change_seq, changed_by, changed_at FROM report_changes)
SELECT report_id, change_seq, lower(trim(changed_by)) AS changed_by, changed_at AT TIME ZONE 'UTC' AS changed_at,
       change_seq = max(change_seq) OVER (PARTITION BY report_id) AS is_last
FROM r
