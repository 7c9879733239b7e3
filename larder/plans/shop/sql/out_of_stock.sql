SELECT product_id, product_name, category_name, company_name AS supplier_name
FROM {{ silver_products }}
JOIN categories USING (category_id)
JOIN suppliers USING (supplier_id)
WHERE units_in_stock = 0 AND discontinued = 0
