SELECT table_name, 'OK' AS status, total_rows AS row_count,
       (SELECT count(*)::INT FROM information_schema.columns AS c WHERE c.table_name = s.table_name) AS column_count
FROM {{ source_sizes }} AS s
UNION ALL SELECT 'territories', 'MISSING', NULL, NULL
