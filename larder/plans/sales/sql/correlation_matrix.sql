WITH names AS (SELECT unnest(['total_sales', 'total_quantity', 'order_count']) AS name),
mart AS (
    SELECT MAP {'total_sales': total_sales::DOUBLE, 'total_quantity': total_quantity, 'order_count': order_count}
        AS cells
    FROM {{ sales_by_product }}
)
SELECT a.name AS column_a, b.name AS column_b,
       (SELECT nullif(corr(cells[a.name], cells[b.name]), 'NaN'::DOUBLE) FROM mart) AS correlation
FROM names AS a, names AS b
