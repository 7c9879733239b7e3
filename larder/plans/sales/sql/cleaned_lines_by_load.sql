WITH latest AS (
    SELECT * EXCLUDE (extracted_at) REPLACE (
        TRY_CAST(unit_price::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
        TRY_CAST(discount::DOUBLE::VARCHAR AS DECIMAL(4, 2)) AS discount
    )
    FROM order_details
    QUALIFY row_number() OVER (PARTITION BY load_date, order_id, product_id ORDER BY extracted_at DESC) = 1
)
SELECT *,
       (unit_price::DECIMAL(20, 2) * quantity * (1 - discount))::DECIMAL(30, 4) AS exact_total,
       TRY_CAST(round(exact_total, 2) AS DECIMAL(10, 2)) AS line_total
FROM latest
