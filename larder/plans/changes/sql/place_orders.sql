WITH requests AS {{ checked_order_requests }}
SELECT seq, outcome,
       (SELECT coalesce(max(order_id), 10000) FROM {{ current_order_headers }}) + row_number() OVER (ORDER BY seq)
           AS order_id,
       len(order_items) AS line_count,
       coalesce(list_sum([TRY_CAST(i.unit_price::VARCHAR AS DECIMAL(20, 2)) * i.quantity FOR i IN order_items]), 0)
           ::DECIMAL(30, 2) AS total
FROM requests
WHERE outcome = 'placed'
UNION ALL
SELECT seq, outcome, NULL, NULL, NULL FROM requests WHERE outcome <> 'placed'
