WITH
-- include roles
done AS (SELECT 1)
SELECT change_id, tenant, actor, op, decision FROM decided
