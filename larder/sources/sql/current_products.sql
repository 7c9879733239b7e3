SELECT * EXCLUDE (load_date, extracted_at)
FROM products
WHERE load_date = DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
