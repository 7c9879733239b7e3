SELECT 'categories' AS list_name, category_id AS entry_id, category_name AS entry_name,
       row_number() OVER (ORDER BY category_name, category_id) AS list_position
FROM categories
UNION ALL
SELECT 'suppliers', supplier_id, company_name, row_number() OVER (ORDER BY company_name, supplier_id)
FROM suppliers WHERE NOT is_shipper
UNION ALL
SELECT 'shippers', supplier_id, company_name, row_number() OVER (ORDER BY supplier_id) FROM suppliers WHERE is_shipper
UNION ALL
SELECT 'employees', employee_id, last_name || ' ' || first_name, row_number() OVER (ORDER BY employee_id) FROM employees
