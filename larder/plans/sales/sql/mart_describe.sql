WITH by_product AS {{ sales_by_product }},
by_day AS {{ order_summary }},
cells AS (
    SELECT 'sales_by_product' AS table_name, 'product_name' AS column_name, NULL::DOUBLE AS number, product_name AS text
    FROM by_product
    UNION ALL SELECT 'sales_by_product', 'order_year', order_year, NULL FROM by_product
    UNION ALL SELECT 'sales_by_product', 'order_month', order_month, NULL FROM by_product
    UNION ALL SELECT 'sales_by_product', 'total_sales', total_sales, NULL FROM by_product
    UNION ALL SELECT 'sales_by_product', 'total_quantity', total_quantity, NULL FROM by_product
    UNION ALL SELECT 'sales_by_product', 'order_count', order_count, NULL FROM by_product
    UNION ALL SELECT 'order_summary', 'line_count', line_count, NULL FROM by_day
    UNION ALL SELECT 'order_summary', 'total_sales', total_sales, NULL FROM by_day
    UNION ALL SELECT 'order_summary', 'avg_line_value', avg_line_value, NULL FROM by_day
    -- A row without a value for every column, so that empty marts are described too.
    UNION ALL
    SELECT 'sales_by_product',
           unnest(['product_name', 'order_year', 'order_month', 'total_sales', 'total_quantity', 'order_count']),
           NULL, NULL
    UNION ALL SELECT 'order_summary', unnest(['line_count', 'total_sales', 'avg_line_value']), NULL, NULL
)
SELECT table_name, column_name,
       count(number) + count(text) AS value_count,
       avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number) AS min_value, max(number) AS max_value,
       min(text) AS min_text, max(text) AS max_text
FROM cells
GROUP BY ALL
