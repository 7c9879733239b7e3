SELECT product_id, product_name, units_in_stock, reorder_level, category_name
FROM {{ product_catalog }}
WHERE discontinued = 0 AND units_in_stock <= reorder_level
ORDER BY units_in_stock
