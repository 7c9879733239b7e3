SELECT category_id, category_name, order_year, order_month, make_date(order_year, order_month, 1) AS order_date,
       total_sales, total_quantity, order_count
FROM {{ sales_by_category }}
ORDER BY order_date NULLS FIRST, category_name
