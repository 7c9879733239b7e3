WITH mart AS {{ sales_by_product }},
best AS (
    SELECT product_name FROM mart
    GROUP BY product_id, product_name
    ORDER BY sum(total_sales) DESC NULLS LAST, product_id
    LIMIT 10
)
SELECT product_id, product_name, order_year, order_month, make_date(order_year, order_month, 1) AS order_date,
       total_sales, total_quantity, order_count
FROM mart
WHERE product_name IN (SELECT product_name FROM best)
