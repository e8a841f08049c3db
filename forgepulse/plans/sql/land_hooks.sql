WITH
-- include hooks
done AS (SELECT 1)
SELECT hook_id, received_at, CAST(received_at AS DATE) AS received_date, message FROM hooks_d
