SELECT category_id,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       count(*) AS line_count,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM {{ silver_order_details }}
JOIN {{ silver_products }} USING (product_id)
JOIN {{ silver_orders }} USING (order_id)
JOIN categories USING (category_id)
GROUP BY ALL
