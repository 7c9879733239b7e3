WITH items AS (SELECT seq, unnest(order_items) AS item FROM {{ checked_order_requests }} WHERE outcome = 'placed'),
moves AS (
    SELECT seq, product_id, quantity::BIGINT AS amount, 1::BIGINT AS corrections
    FROM {{ distinct_events }}
    WHERE event_type = 'adjust_stock'
    UNION ALL
    SELECT seq, item.product_id, -item.quantity::BIGINT, 0 FROM items
),
histories AS (
    SELECT product_id, list([amount, corrections] ORDER BY seq) AS moves,
           sum(corrections) AS corrections, -sum(amount) FILTER (corrections = 0) AS ordered
    FROM moves
    GROUP BY product_id
),
-- The state is the stock and the number of corrections applied so far.
replayed AS (
    SELECT *,
           list_reduce(
               coalesce(moves, []),
               lambda state, m: if(m[2] = 0 OR state[1] + m[1] >= 0, [state[1] + m[1], state[2] + m[2]], state),
               [units_in_stock::BIGINT, 0]
           ) AS state
    FROM {{ current_products }}
    LEFT JOIN histories USING (product_id)
)
SELECT product_id,
       units_in_stock::BIGINT AS opening_stock,
       coalesce(ordered, 0)::BIGINT AS units_ordered,
       state[2] AS applied_count,
       (coalesce(corrections, 0) - state[2])::BIGINT AS rejected_count,
       state[1] AS closing_stock
FROM replayed
