SELECT company_name, country,
       round(sum(exact_total), 2)::DECIMAL(30, 2) AS total_sales,
       (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, company_name NULLS LAST, country NULLS LAST))::INT
           AS sales_rank
FROM {{ valued_lines }}
JOIN {{ silver_orders }} USING (order_id)
JOIN {{ silver_customers }} USING (customer_id)
GROUP BY company_name, country
ORDER BY sales_rank
LIMIT 10
