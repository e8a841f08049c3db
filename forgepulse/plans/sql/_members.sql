tenants AS (
    SELECT DISTINCT email,
           CASE lower(trim(split_part(email, '@', -1))) WHEN 'quarry-old.example' THEN 'quarrylabs.example'
                ELSE lower(trim(split_part(email, '@', -1))) END AS org
    FROM norm_profiles WHERE provider = 'oidc' AND contains(email, '@')
),
flags AS (
    SELECT p.tenant, p.email, coalesce(bool_or(h.role = 'Admin'), false) AS is_admin,
           coalesce(bool_or(h.role = 'MSRAdmin'), false) AS is_msr_admin
    FROM (SELECT org AS tenant, email FROM tenants UNION SELECT tenant, email FROM held) p
    LEFT JOIN held h USING (tenant, email)
    GROUP BY p.tenant, p.email
),
