WITH
-- include hooks
-- include ledger
done AS (SELECT 1)
SELECT hook_id, received_at, route, outcome, reason FROM ledger
