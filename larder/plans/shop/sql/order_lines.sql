SELECT order_id, product_id, product_name, d.unit_price, quantity, discount, exact_total AS subtotal
FROM {{ valued_lines }} AS d
LEFT JOIN {{ current_products }} USING (product_id)
