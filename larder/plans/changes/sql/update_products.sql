WITH stored AS {{ current_products }},
edits AS (
    SELECT * FROM app_events
    WHERE event_type = 'update_product' AND product_name IS NOT NULL AND unit_price IS NOT NULL
      AND category_id IN (SELECT category_id FROM categories) AND supplier_id IN (SELECT supplier_id FROM suppliers)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
)
SELECT *, NULL::BIGINT AS applied_seq FROM stored ANTI JOIN edits USING (product_id)
UNION ALL
SELECT product_id, e.product_name, e.supplier_id, e.category_id, e.quantity_per_unit, e.unit_price::FLOAT,
       units_in_stock, units_on_order, reorder_level, coalesce(e.discontinued, 0), seq
FROM stored JOIN edits AS e USING (product_id)
