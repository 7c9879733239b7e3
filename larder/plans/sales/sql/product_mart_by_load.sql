SELECT load_date, product_id, product_name,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       sum(line_total)::DECIMAL(20, 2) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS order_count
FROM {{ cleaned_lines_by_load }}
JOIN {{ cleaned_products_by_load }} USING (load_date, product_id)
JOIN {{ cleaned_orders_by_load }} USING (load_date, order_id)
GROUP BY ALL
