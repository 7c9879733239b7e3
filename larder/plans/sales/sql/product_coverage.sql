SELECT product_name, count(*) AS month_count, sum(total_sales)::DECIMAL(30, 2) AS lifetime_sales
FROM {{ sales_by_product }}
GROUP BY product_name
ORDER BY lifetime_sales DESC NULLS LAST
