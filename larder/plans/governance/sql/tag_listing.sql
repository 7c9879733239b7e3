WITH ours AS (SELECT * FROM catalog_tables WHERE catalog_name = 'trade')
SELECT 'table' AS tag_level, schema_name, table_name, NULL::VARCHAR AS column_name, unnest(tags, max_depth := 2)
FROM ours
UNION ALL
SELECT 'column', schema_name, table_name, entry.column_name, unnest(entry.tags, max_depth := 2)
FROM (SELECT *, unnest(table_columns) AS entry FROM ours)
