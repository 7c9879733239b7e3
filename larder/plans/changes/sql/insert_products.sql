WITH requests AS (
    SELECT *,
           CASE WHEN product_name IS NULL OR category_id IS NULL OR supplier_id IS NULL OR unit_price IS NULL
                    THEN 'invalid'
                WHEN category_id NOT IN (SELECT category_id FROM categories)
                  OR supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown_key'
                ELSE 'inserted' END AS outcome
    FROM {{ distinct_events }}
    WHERE event_type = 'insert_product'
)
SELECT seq, outcome,
       (SELECT coalesce(max(product_id), 0) FROM {{ current_products }}) + row_number() OVER (ORDER BY seq)
           AS product_id,
       product_name, supplier_id, category_id, quantity_per_unit, unit_price::FLOAT AS unit_price,
       0 AS units_in_stock, 0 AS units_on_order, 0 AS reorder_level, coalesce(discontinued, 0) AS discontinued
FROM requests
WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT seq, outcome FROM requests WHERE outcome <> 'inserted'
