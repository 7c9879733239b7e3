SELECT table_name, loaded_rows AS row_count, '2025-06-30' AS load_date, 'SUCCESS' AS status FROM {{ source_sizes }}
UNION ALL SELECT 'territories', 0, '2025-06-30', 'FAILURE'
