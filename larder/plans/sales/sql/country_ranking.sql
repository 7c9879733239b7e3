SELECT country,
       round(sum(exact_total), 2)::DECIMAL(30, 2) AS total_sales,
       count(DISTINCT order_id) AS order_count,
       (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, country NULLS LAST))::INT AS sales_rank
FROM {{ valued_lines }}
JOIN {{ silver_orders }} USING (order_id)
JOIN {{ silver_customers }} USING (customer_id)
GROUP BY country
