SELECT * EXCLUDE (load_date, extracted_at)
FROM order_headers
WHERE load_date = DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
