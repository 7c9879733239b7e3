WITH c AS {{ current_customers }}, p AS {{ current_products }}, o AS {{ current_order_headers }},
d AS {{ silver_order_details }}
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(customer_id) AS checked_rows,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM c)) AS orphan_rows
FROM o
UNION ALL
SELECT 'order_headers', 'employee_id', 'employees', count(employee_id),
       count(employee_id) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
FROM o
UNION ALL
SELECT 'order_headers', 'ship_via', 'suppliers', count(ship_via),
       count(ship_via) FILTER (ship_via NOT IN (SELECT supplier_id FROM suppliers WHERE is_shipper))
FROM o
UNION ALL
SELECT 'order_details', 'order_id', 'order_headers', count(order_id),
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM o))
FROM d
UNION ALL
SELECT 'order_details', 'product_id', 'products', count(product_id),
       count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM p))
FROM d
UNION ALL
SELECT 'products', 'category_id', 'categories', count(category_id),
       count(category_id) FILTER (category_id NOT IN (SELECT category_id FROM categories))
FROM p
UNION ALL
SELECT 'products', 'supplier_id', 'suppliers', count(supplier_id),
       count(supplier_id) FILTER (supplier_id NOT IN (SELECT supplier_id FROM suppliers))
FROM p
UNION ALL
SELECT 'employees', 'reports_to', 'employees', count(reports_to),
       count(reports_to) FILTER (reports_to NOT IN (SELECT employee_id FROM employees))
FROM employees
