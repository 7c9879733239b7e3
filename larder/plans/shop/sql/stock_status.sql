SELECT product_id, product_name, units_in_stock, reorder_level,
       CASE WHEN discontinued <> 0 THEN 'discontinued'
            WHEN coalesce(units_in_stock, 0) <= coalesce(reorder_level, 0) THEN 'reorder'
            ELSE 'normal' END AS status,
       CASE WHEN status <> 'reorder' THEN NULL WHEN units_in_stock = 0 THEN 'danger' ELSE 'warning' END AS alert_level
FROM {{ current_products }}
