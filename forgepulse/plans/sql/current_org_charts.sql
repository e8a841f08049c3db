WITH RECURSIVE
-- include org
done AS (SELECT 1)
SELECT tenant, saved_by, saved_at, chart_json,
       CASE WHEN json_valid(chart_json) AND json_type(chart_json, '$.nodeDataArray') = 'ARRAY'
            THEN CAST(json_array_length(chart_json, '$.nodeDataArray') AS INTEGER) END AS node_count
FROM charts
