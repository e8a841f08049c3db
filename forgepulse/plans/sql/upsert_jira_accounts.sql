WITH
-- include users
at_rows AS (
    SELECT n.sign_in_id, n.signed_in_at, n.id AS account_id, n.email, n.user_name, n.display_name, n.photo,
           CASE WHEN json_valid(s.profile) AND json_type(s.profile, '$.accessibleResources') IS NOT NULL
                     AND json_type(s.profile, '$.accessibleResources') <> 'NULL'
                THEN CAST(json_extract(s.profile, '$.accessibleResources') AS VARCHAR) END AS sites
    FROM norm_profiles n JOIN sign_ins s USING (sign_in_id)
    WHERE n.provider = 'atlassian' AND coalesce(trim(n.id), '') <> ''
),
newest AS (
    SELECT * FROM at_rows
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY signed_in_at DESC, sign_in_id DESC) = 1
),
last AS (SELECT account_id, max(signed_in_at) AS last_updated FROM at_rows GROUP BY account_id)
SELECT n.account_id, n.email, n.user_name, n.display_name, n.photo, coalesce(n.sites, '[]') AS sites_json,
       l.last_updated
FROM newest n JOIN last l USING (account_id)
