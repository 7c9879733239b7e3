SELECT 'customers' AS table_name, load_date, count(*) AS row_count FROM customers GROUP BY load_date
UNION ALL SELECT 'products', load_date, count(*) FROM products GROUP BY load_date
UNION ALL SELECT 'order_headers', load_date, count(*) FROM order_headers GROUP BY load_date
UNION ALL SELECT 'order_details', load_date, count(*) FROM order_details GROUP BY load_date
