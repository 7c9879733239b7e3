SELECT 'order_details' AS table_name, count(*) AS row_count, count(DISTINCT (order_id, product_id)) AS unique_keys,
       sum(line_total)::DECIMAL(30, 2) AS total_sales
FROM {{ silver_order_details }}
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id), NULL FROM {{ silver_customers }}
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id), NULL FROM {{ silver_orders }}
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), NULL FROM {{ silver_products }}
