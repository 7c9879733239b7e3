SELECT order_month,
       avg(mart.total_sales) AS avg_sales,
       sum(mart.total_sales)::DECIMAL(30, 2) AS total_sales,
       count(*) AS data_points
FROM {{ sales_by_product }} AS mart
GROUP BY order_month
