WITH
-- include reports
done AS (SELECT 1)
SELECT author, report_id, report_year, report_month, report_number, status, manager_status,
       CASE manager_status WHEN 1 THEN 'Needs improvement' WHEN 3 THEN 'Achieved' WHEN 7 THEN 'Exceeded' END AS rating
FROM reports
