WITH
-- include users
done AS (SELECT 1)
SELECT email, user_name, display_name, profile_url, photo, last_updated FROM users_base
