-- Plays each product's actions, and its cart's clears, one at a time. A null quantity means "not in the cart".
WITH actions AS (
    SELECT client_id, product_id, seq, event_type, quantity::BIGINT AS quantity,
           TRY_CAST(unit_price::VARCHAR AS DECIMAL(20, 2)) AS price
    FROM {{ distinct_events }}
    WHERE client_id IS NOT NULL AND CASE event_type
        WHEN 'cart_add' THEN product_id IS NOT NULL AND quantity IS NOT NULL AND isfinite(unit_price)
        WHEN 'cart_set' THEN product_id IS NOT NULL AND quantity IS NOT NULL
        WHEN 'cart_remove' THEN product_id IS NOT NULL
        ELSE event_type = 'cart_clear' END
)
SELECT item.client_id, item.product_id,
       list_reduce(
           list({'action': event_type, 'quantity': quantity, 'price': price} ORDER BY seq),
           lambda held, step: CASE
               WHEN step.action IN ('cart_remove', 'cart_clear') THEN {'action': '', 'quantity': NULL, 'price': NULL}
               WHEN held.quantity IS NULL THEN if(step.action = 'cart_add', step, held)
               WHEN step.action = 'cart_set' THEN {'action': '', 'quantity': step.quantity, 'price': held.price}
               ELSE {'action': '', 'quantity': held.quantity + step.quantity, 'price': held.price} END,
           {'action': '', 'quantity': NULL::BIGINT, 'price': NULL::DECIMAL(20, 2)}
       ) AS held
FROM (SELECT DISTINCT client_id, product_id FROM actions) AS item
JOIN actions
  ON actions.client_id = item.client_id AND (actions.product_id = item.product_id OR event_type = 'cart_clear')
GROUP BY item.client_id, item.product_id
