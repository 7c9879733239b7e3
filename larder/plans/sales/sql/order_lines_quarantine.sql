SELECT order_id, product_id, unit_price, quantity, line_total,
       concat_ws(
           ',',
           CASE WHEN unit_price < 0 THEN 'negative_price' END,
           CASE WHEN order_id NOT IN (SELECT order_id FROM {{ silver_orders }}) THEN 'unknown_order' END,
           CASE WHEN product_id NOT IN (SELECT product_id FROM {{ silver_products }}) THEN 'unknown_product' END
       ) AS reasons
FROM {{ silver_order_details }}
WHERE unit_price < 0
   OR order_id NOT IN (SELECT order_id FROM {{ silver_orders }})
   OR product_id NOT IN (SELECT product_id FROM {{ silver_products }})
