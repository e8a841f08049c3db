rc_d AS (SELECT DISTINCT * FROM report_changes),
rep_last AS (SELECT * FROM rc_d QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY change_seq DESC) = 1),
rep_created AS (SELECT report_id, min(changed_at AT TIME ZONE 'UTC') AS created_at FROM rc_d GROUP BY report_id),
rep_parts AS (
    SELECT *, list_filter(list_transform(string_split(coalesce(reviewers, ''), ','), lambda x: lower(trim(x))),
                          lambda x: x <> '') AS parts
    FROM rep_last
),
reports AS (
    SELECT r.report_id, lower(trim(r.tenant)) AS tenant, lower(trim(r.author)) AS author, r.details,
           list_filter(r.parts, lambda x, i: list_position(r.parts, x) = i) AS reviewers,
           r.status, r.links, lower(trim(r.manager)) AS manager, r.manager_comment, r.manager_status, r.report_year,
           r.report_month, r.report_number, c.created_at, r.changed_at AT TIME ZONE 'UTC' AS updated_at
    FROM rep_parts r JOIN rep_created c USING (report_id)
),
