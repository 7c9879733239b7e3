SELECT product_id, product_name,
       sum(mart.total_sales)::DECIMAL(30, 2) AS total_sales,
       sum(mart.total_quantity)::BIGINT AS total_quantity,
       avg(mart.total_sales) AS avg_monthly_sales
FROM {{ sales_by_product }} AS mart
GROUP BY product_id, product_name
ORDER BY 3 DESC NULLS LAST
