WITH k AS (
    SELECT DISTINCT kudos_id, lower(trim(tenant)) AS tenant, lower(trim(sender)) AS sender,
           lower(trim(target)) AS target, sent_at AT TIME ZONE 'UTC' AS sent_at
    FROM kudos
),
d AS (SELECT date_trunc('day', max(sent_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of FROM kudos),
agg AS (
    SELECT tenant, target, count(*) AS received, count(DISTINCT sender) AS senders
    FROM k, d WHERE sent_at >= as_of - INTERVAL 30 DAY AND sent_at < as_of AND sender <> target
    GROUP BY tenant, target
)
SELECT tenant, target, received, senders,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY received DESC, target) AS INTEGER) AS rank
FROM agg
