SELECT 'gold' AS layer, table_name, row_count, total_sales FROM {{ gold_aggregate }}
UNION ALL SELECT 'silver', table_name, row_count, total_sales FROM {{ silver_sizes }}
UNION ALL SELECT 'bronze', table_name, loaded_rows, NULL FROM {{ source_sizes }}
UNION ALL SELECT 'ops', 'ingestion_log', 8, NULL
UNION ALL SELECT 'ops', 'dq_results', 3, NULL
UNION ALL SELECT 'ops', 'job_runs', 1, NULL
