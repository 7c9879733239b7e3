WITH designed AS (
    SELECT 'bronze.' || name AS source, 'silver.' || name AS target
    FROM unnest(['customers', 'orders', 'order_details', 'products']) AS tables (name)
    UNION ALL
    SELECT unnest(['silver.orders', 'silver.order_details']), 'gold.' || name
    FROM unnest(['sales_by_product', 'sales_by_customer', 'sales_by_category', 'order_summary']) AS marts (name)
    UNION ALL
    VALUES ('silver.products', 'gold.sales_by_product'), ('silver.products', 'gold.sales_by_category'),
           ('silver.customers', 'gold.sales_by_customer'), ('bronze.categories', 'gold.sales_by_category')
)
SELECT 'trade.' || source AS source_table, 'trade.' || target AS target_table,
       if(seen.source_table IS NULL, 'MISS', 'PASS') AS status,
       count(seen.source_table) OVER () AS found_count,
       count(*) OVER () - found_count AS missed_count
FROM designed
LEFT JOIN {{ direct_flows }} AS seen
  ON seen.source_table = 'trade.' || source AND seen.target_table = 'trade.' || target
