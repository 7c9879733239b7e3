SELECT min(make_date(order_year, order_month, 1)) AS min_date,
       max(make_date(order_year, order_month, 1)) AS max_date,
       count(DISTINCT product_name) AS product_count,
       count(DISTINCT make_date(order_year, order_month, 1)) AS month_count,
       count(*) AS total_rows,
       count(*) - count(total_sales) AS null_sales,
       count(*) FILTER (total_sales = 0) AS zero_sales,
       count(*) - count(total_quantity) AS null_qty,
       count(*) - count(order_count) AS null_orders
FROM {{ sales_by_product }}
