WITH tags AS {{ tag_listing }},
wanted (search_name, tag_level, tag_name, tag_value, tags_needed) AS (
    VALUES ('sales_domain', 'table', 'domain', 'sales', 1),
           ('pii_tables', 'table', 'pii', 'true', 1),
           ('pii_columns', 'column', 'pii', 'true', 1),
           ('aggregates', 'table', 'data_type', 'aggregate', 1),
           ('gold_sales', 'table', 'layer', 'gold', 2),
           ('gold_sales', 'table', 'domain', 'sales', 2)
)
SELECT search_name, schema_name, table_name, column_name
FROM tags JOIN wanted USING (tag_level, tag_name, tag_value)
GROUP BY search_name, schema_name, table_name, column_name, tags_needed
HAVING count(DISTINCT tag_name) = tags_needed
UNION ALL
SELECT 'keyword', schema_name, table_name, NULL
FROM catalog_tables
WHERE catalog_name = 'trade' AND contains(table_comment, '売上')
