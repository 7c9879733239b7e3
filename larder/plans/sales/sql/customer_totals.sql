SELECT company_name, country,
       sum(mart.total_sales)::DECIMAL(30, 2) AS total_sales,
       sum(order_count)::BIGINT AS total_orders,
       avg(mart.avg_order_value) AS avg_order_value
FROM {{ sales_by_customer }} AS mart
GROUP BY company_name, country
ORDER BY 3 DESC NULLS LAST
