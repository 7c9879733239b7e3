SELECT client_id,
       coalesce(sum(held.quantity), 0)::BIGINT AS item_count,
       coalesce(sum(held.price * held.quantity), 0)::DECIMAL(30, 2) AS total
FROM {{ replayed_cart_items }}
GROUP BY client_id
