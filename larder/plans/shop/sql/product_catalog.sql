SELECT p.*, category_name, company_name AS supplier_name
FROM {{ current_products }} AS p
LEFT JOIN categories USING (category_id)
LEFT JOIN suppliers USING (supplier_id)
ORDER BY category_name NULLS LAST, product_name
