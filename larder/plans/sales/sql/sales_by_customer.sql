-- The mean is rounded half up in whole millionths, because DuckDB divides decimals as doubles.
SELECT customer_id, company_name, country,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       sum(line_total)::DECIMAL(20, 2) AS total_sales,
       count(*) AS order_count,
       ((((sum(line_total) * 2000000)::HUGEINT + sign(sum(line_total)) * count(line_total))
           // (2 * count(line_total)))::DECIMAL(20, 0) * 0.000001)::DECIMAL(14, 6) AS avg_order_value
FROM {{ silver_order_details }}
JOIN {{ silver_orders }} USING (order_id)
JOIN {{ silver_customers }} USING (customer_id)
GROUP BY ALL
