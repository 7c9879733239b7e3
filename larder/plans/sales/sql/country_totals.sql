SELECT country, sum(mart.total_sales)::DECIMAL(30, 2) AS total_sales, count(DISTINCT company_name) AS customer_count
FROM {{ sales_by_customer }} AS mart
GROUP BY country
ORDER BY 2 DESC NULLS LAST
