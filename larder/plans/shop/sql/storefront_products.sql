SELECT product_id, product_name, category_name, quantity_per_unit, unit_price, (units_in_stock > 0) IS TRUE AS orderable
FROM {{ product_catalog }}
WHERE discontinued = 0
