WITH atl AS (
    SELECT sign_in_id, signed_in_at, trim(json_extract_string(profile, '$.id')) AS account_id,
           CASE WHEN json_type(profile, '$.accessibleResources') = 'ARRAY'
                THEN CAST(json_extract(profile, '$.accessibleResources') AS JSON[]) END AS sites
    FROM sign_ins WHERE provider = 'atlassian' AND json_valid(profile)
),
newest AS (
    SELECT * FROM atl WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY signed_in_at DESC, sign_in_id DESC) = 1
),
x AS (SELECT account_id, unnest(sites) AS s, unnest(range(len(sites))) AS pos FROM newest WHERE sites IS NOT NULL)
SELECT account_id, CAST(pos AS INTEGER) AS pos, json_extract_string(s, '$.id') AS site_id,
       json_extract_string(s, '$.url') AS url, json_extract_string(s, '$.name') AS name, pos = 0 AS is_default
FROM x
