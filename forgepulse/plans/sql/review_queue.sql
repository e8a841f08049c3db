WITH
-- include users
-- include roles
-- include members
-- include reports
done AS (SELECT 1)
SELECT DISTINCT viewer, report_id, tenant, author, status, created_at FROM (
    SELECT unnest(reviewers) AS viewer, report_id, tenant, author, status, created_at FROM reports
    UNION ALL
    SELECT manager, report_id, tenant, author, status, created_at FROM reports WHERE manager IS NOT NULL
    UNION ALL
    SELECT f.email, r.report_id, r.tenant, r.author, r.status, r.created_at
    FROM reports r JOIN flags f ON f.tenant = r.tenant AND f.is_msr_admin
)
