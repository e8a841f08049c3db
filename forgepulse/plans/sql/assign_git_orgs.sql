WITH
-- include git_orgs
done AS (SELECT 1)
SELECT * FROM git_orgs
