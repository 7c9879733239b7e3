SELECT category_id, category_name,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       sum(line_total)::DECIMAL(20, 2) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS order_count
FROM {{ silver_order_details }}
JOIN {{ silver_products }} USING (product_id)
JOIN {{ silver_orders }} USING (order_id)
JOIN categories USING (category_id)
GROUP BY ALL
