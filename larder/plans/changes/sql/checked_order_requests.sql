WITH known AS (SELECT coalesce(list(product_id), []) AS product_ids FROM {{ current_products }})
SELECT seq, order_items,
       CASE WHEN customer_id IS NULL THEN 'forbidden'
            WHEN ship_via IS NULL OR order_items IS NULL
              OR shipment.ship_name || shipment.ship_address || shipment.ship_city || shipment.ship_country IS NULL
              OR len([i FOR i IN order_items IF isfinite(i.unit_price + i.product_id + i.quantity)]) < len(order_items)
                THEN 'invalid'
            WHEN customer_id NOT IN (SELECT customer_id FROM {{ current_customers }})
              OR ship_via NOT IN (SELECT supplier_id FROM suppliers WHERE is_shipper)
              OR NOT list_has_all(product_ids, [i.product_id FOR i IN order_items])
                THEN 'unknown_key'
            WHEN list_unique([i.product_id FOR i IN order_items]) < len(order_items) THEN 'repeated_product'
            ELSE 'placed' END AS outcome
FROM {{ distinct_events }}, known
WHERE event_type = 'place_order'
