SELECT * EXCLUDE (extracted_at) REPLACE (
    trim(product_name, ' ') AS product_name,
    TRY_CAST(unit_price::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
    coalesce(units_in_stock, 0) AS units_in_stock,
    coalesce(units_on_order, 0) AS units_on_order,
    coalesce(reorder_level, 0) AS reorder_level
)
FROM products
QUALIFY row_number() OVER (PARTITION BY load_date, product_id ORDER BY extracted_at DESC) = 1
