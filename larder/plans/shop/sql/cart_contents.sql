SELECT client_id, product_id, held.quantity, held.price::DECIMAL(30, 2) AS unit_price
FROM {{ replayed_cart_items }}
WHERE held.quantity IS NOT NULL
