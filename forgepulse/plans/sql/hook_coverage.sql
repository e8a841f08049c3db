WITH latest AS (
    SELECT lower(trim(org)) AS git_org, status_code, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at
    FROM api_responses WHERE kind = 'hooks'
    QUALIFY row_number() OVER (PARTITION BY lower(trim(org)) ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT git_org,
       coalesce(status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0,
                false) AS covered,
       status_code, fetched_at AS checked_at
FROM latest
