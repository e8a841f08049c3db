WITH
-- include users
rows_ AS (
    SELECT CASE lower(trim(split_part(email, '@', -1))) WHEN 'quarry-old.example' THEN 'quarrylabs.example'
                ELSE lower(trim(split_part(email, '@', -1))) END AS tenant_id, signed_in_at, email
    FROM norm_profiles WHERE contains(email, '@')
)
SELECT tenant_id, max(signed_in_at) AS last_active_at, count(*) AS sign_ins, count(DISTINCT email) AS people
FROM rows_ GROUP BY tenant_id
