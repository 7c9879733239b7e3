-- Folds all of a product's earlier corrections into the stock that each correction finds.
WITH corrections AS (
    SELECT seq, e.product_id, quantity, units_in_stock, p.product_id IS NOT NULL AS is_known,
           list(quantity::BIGINT) OVER (
               PARTITION BY e.product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM {{ distinct_events }} AS e
    LEFT JOIN {{ current_products }} AS p ON p.product_id = e.product_id
    WHERE event_type = 'adjust_stock'
),
tried AS (
    SELECT *,
           quantity + list_reduce(
               coalesce(earlier, []), lambda stock, n: if(stock + n >= 0, stock + n, stock), units_in_stock::BIGINT
           ) AS result
    FROM corrections
)
SELECT seq, product_id, quantity AS adjustment,
       CASE WHEN product_id IS NULL OR quantity IS NULL THEN 'invalid'
            WHEN NOT is_known THEN 'unknown_product'
            WHEN units_in_stock IS NULL THEN 'null_stock'
            WHEN result < 0 THEN 'negative_stock'
            ELSE 'applied' END AS outcome,
       if(outcome = 'applied', result, NULL) AS stock_after
FROM tried
