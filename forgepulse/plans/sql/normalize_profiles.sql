WITH
-- include users
done AS (SELECT 1)
SELECT sign_in_id, provider, signed_in_at, id, user_name, display_name, email, photo, profile_url FROM norm_profiles
