SELECT schema_name, table_name, entry.column_name,
       coalesce(table_comment, '') AS table_comment,
       coalesce(entry.column_comment, '') AS column_comment
FROM (SELECT *, unnest(table_columns) AS entry FROM catalog_tables)
WHERE catalog_name = 'trade' AND schema_name IN ('bronze', 'silver', 'gold', 'ops')
  AND entry.column_name <> '' AND entry.column_name NOT LIKE '#%'
