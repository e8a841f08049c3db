WITH rc_d AS (SELECT DISTINCT * FROM report_changes),
parts AS (
    SELECT *, list_filter(list_transform(string_split(coalesce(reviewers, ''), ','), lambda x: lower(trim(x))),
                          lambda x: x <> '') AS p
    FROM rc_d
),
lists AS (SELECT *, list_filter(p, lambda x, i: list_position(p, x) = i) AS revs FROM parts)
SELECT report_id, change_seq, unnest(CASE WHEN len(revs) > 0 THEN revs ELSE [NULL] END) AS reviewer, status,
       manager_status, lower(changed_by) AS changed_by, changed_at AT TIME ZONE 'UTC' AS changed_at
FROM lists
