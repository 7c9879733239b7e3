WITH loads AS {{ cleaned_orders_by_load }},
earlier AS (SELECT * EXCLUDE (load_date) FROM loads WHERE load_date = DATE '2025-06-29'),
later AS (SELECT * EXCLUDE (load_date) FROM loads WHERE load_date = DATE '2025-06-30')
SELECT order_id,
       CASE WHEN earlier.order_id IS NULL THEN 'inserted'
            WHEN later.order_id IS NULL THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       later.order_date, later.shipped_date, later.ship_country
FROM earlier FULL JOIN later USING (order_id)
