WITH
-- include hooks
-- include work_items
done AS (SELECT 1)
SELECT * FROM boards_items
