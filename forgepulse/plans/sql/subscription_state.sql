WITH c AS (SELECT DISTINCT * FROM subscription_changes)
SELECT subscription_id,
       arg_max(plan_id, change_seq) FILTER (WHERE plan_id IS NOT NULL) AS plan_id,
       arg_max(quantity, change_seq) FILTER (WHERE quantity IS NOT NULL) AS quantity,
       arg_max(details_json, change_seq) FILTER (WHERE details_json IS NOT NULL) AS details_json,
       coalesce(arg_max(is_activated, change_seq) FILTER (WHERE is_activated IS NOT NULL), false) AS is_activated,
       arg_min(changed_at AT TIME ZONE 'UTC', change_seq) AS created_at,
       max(changed_at AT TIME ZONE 'UTC') AS updated_at
FROM c GROUP BY subscription_id
