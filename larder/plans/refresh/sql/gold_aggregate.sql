WITH totals AS (
    SELECT 'order_summary' AS table_name, count(*) AS row_count, sum(total_sales) AS sales, sum(line_count) AS lines
    FROM {{ order_summary }}
    UNION ALL SELECT 'sales_by_product', count(*), sum(total_sales), sum(order_count) FROM {{ sales_by_product }}
    UNION ALL SELECT 'sales_by_customer', count(*), sum(total_sales), sum(order_count) FROM {{ sales_by_customer }}
    UNION ALL SELECT 'sales_by_category', count(*), sum(total_sales), sum(order_count) FROM {{ sales_by_category }}
)
SELECT table_name, row_count, sales::DECIMAL(30, 2) AS total_sales, coalesce(lines, 0)::BIGINT AS line_count FROM totals
