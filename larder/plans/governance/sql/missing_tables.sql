WITH expected AS (
    SELECT 'bronze' AS schema_name,
           unnest(['categories', 'customer_customer_demo', 'customer_demographics', 'customers', 'employee_territories',
                   'employees', 'order_details', 'orders', 'products', 'region', 'shippers', 'suppliers', 'territories',
                   'us_states']) AS table_name
    UNION ALL SELECT 'silver', unnest(['customers', 'order_details', 'orders', 'products'])
    UNION ALL SELECT 'gold', unnest(['order_summary', 'sales_by_category', 'sales_by_customer', 'sales_by_product'])
    UNION ALL SELECT 'ops', unnest(['dq_results', 'ingestion_log', 'job_runs'])
)
SELECT schema_name, table_name, if(catalog_name IS NULL, 'MISSING', 'OK') AS status
FROM expected
LEFT JOIN (SELECT * FROM catalog_tables WHERE catalog_name = 'trade') USING (schema_name, table_name)
