profiles AS (
    SELECT sign_in_id, provider, signed_in_at AT TIME ZONE 'UTC' AS signed_in_at,
           CASE WHEN json_valid(profile) THEN profile END AS p
    FROM sign_ins
),
norm_profiles AS (
    SELECT sign_in_id, provider, signed_in_at,
           CASE WHEN p IS NOT NULL THEN
               CASE WHEN provider = 'atlassian' THEN trim(json_extract_string(p, '$.id'))
                    ELSE json_extract_string(p, '$.id') END END AS id,
           CASE WHEN p IS NOT NULL THEN
               CASE provider WHEN 'github' THEN json_extract_string(p, '$.username')
                             WHEN 'atlassian' THEN json_extract_string(p, '$.displayName')
                             WHEN 'oidc' THEN json_extract_string(p, '$._json.username') END END AS user_name,
           CASE WHEN p IS NOT NULL THEN json_extract_string(p, '$.displayName') END AS display_name,
           CASE WHEN p IS NOT NULL THEN coalesce(lower(trim(
               CASE provider WHEN 'github' THEN json_extract_string(p, '$.emails[0].value')
                             WHEN 'atlassian' THEN json_extract_string(p, '$.email')
                             WHEN 'oidc' THEN json_extract_string(p, '$._json.username') END)), '') END AS email,
           CASE WHEN p IS NOT NULL THEN coalesce(
               CASE provider WHEN 'github' THEN json_extract_string(p, '$.photos[0].value')
                             WHEN 'atlassian' THEN json_extract_string(p, '$.photo')
                             WHEN 'oidc' THEN '' END, '') END AS photo,
           CASE WHEN p IS NOT NULL THEN json_extract_string(p, '$.profileUrl') END AS profile_url
    FROM profiles
),
user_rows AS (
    SELECT email, signed_in_at, sign_in_id,
           CASE WHEN trim(user_name) <> '' THEN user_name END AS user_name,
           CASE WHEN trim(display_name) <> '' THEN display_name END AS display_name,
           CASE WHEN trim(profile_url) <> '' THEN profile_url END AS profile_url,
           CASE WHEN trim(photo) <> '' THEN photo END AS photo
    FROM norm_profiles
    WHERE provider IN ('github', 'oidc') AND coalesce(email, '') <> ''
),
users_base AS (
    SELECT email,
           arg_max(user_name, (signed_in_at, sign_in_id)) FILTER (WHERE user_name IS NOT NULL) AS user_name,
           coalesce(arg_max(display_name, (signed_in_at, sign_in_id)) FILTER (WHERE display_name IS NOT NULL), '')
               AS display_name,
           arg_max(profile_url, (signed_in_at, sign_in_id)) FILTER (WHERE profile_url IS NOT NULL) AS profile_url,
           coalesce(arg_max(photo, (signed_in_at, sign_in_id)) FILTER (WHERE photo IS NOT NULL), '') AS photo,
           max(signed_in_at) AS last_updated
    FROM user_rows GROUP BY email
),
link_rows AS (
    SELECT lower(trim(email)) AS email, requested_at AT TIME ZONE 'UTC' AS requested_at, link_id,
           CASE WHEN lower(trim(git_user_name)) <> '' THEN lower(trim(git_user_name)) END AS git_user_name,
           CASE WHEN trim(jira_user_name) <> '' THEN trim(jira_user_name) END AS jira_user_name,
           CASE WHEN trim(boards_user_name) <> '' THEN trim(boards_user_name) END AS boards_user_name
    FROM identity_links
),
link_names AS (
    SELECT email,
           arg_max(git_user_name, (requested_at, link_id)) FILTER (WHERE git_user_name IS NOT NULL) AS git_user_name,
           arg_max(jira_user_name, (requested_at, link_id)) FILTER (WHERE jira_user_name IS NOT NULL) AS jira_user_name,
           arg_max(boards_user_name, (requested_at, link_id)) FILTER (WHERE boards_user_name IS NOT NULL)
               AS boards_user_name
    FROM link_rows GROUP BY email
),
users AS (
    SELECT u.email, u.user_name, u.display_name, u.profile_url, u.photo, u.last_updated,
           l.git_user_name, l.jira_user_name, l.boards_user_name
    FROM users_base u LEFT JOIN link_names l ON l.email = u.email
),
