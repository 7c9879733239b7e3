SELECT order_year, order_month,
       make_date(order_year, order_month, 1) AS order_date,
       sum(total_sales)::DECIMAL(30, 2) AS monthly_sales,
       sum(total_quantity)::BIGINT AS monthly_quantity,
       sum(order_count)::BIGINT AS monthly_orders
FROM {{ sales_by_product }}
GROUP BY ALL
