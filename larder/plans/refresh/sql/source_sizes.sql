SELECT 'categories' AS table_name, count(*) AS total_rows, count(*) AS loaded_rows,
       count(DISTINCT category_id) AS unique_keys
FROM categories
UNION ALL SELECT 'suppliers', count(*), count(*), count(DISTINCT supplier_id) FROM suppliers
UNION ALL SELECT 'employees', count(*), count(*), count(DISTINCT employee_id) FROM employees
UNION ALL
SELECT 'customers', count(*), count(*) FILTER (load_date = '2025-06-30'), count(DISTINCT customer_id) FROM customers
UNION ALL
SELECT 'products', count(*), count(*) FILTER (load_date = '2025-06-30'), count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'order_headers', count(*), count(*) FILTER (load_date = '2025-06-30'), count(DISTINCT order_id)
FROM order_headers
UNION ALL
SELECT 'order_details', count(*), count(*) FILTER (load_date = '2025-06-30'), count(DISTINCT (order_id, product_id))
FROM order_details
