SELECT make_date(order_year, order_month, 1) AS order_date, order_year, order_month, product_id, mart.product_name,
       category_name, unit_price, total_quantity, order_count, total_sales
FROM {{ sales_by_product }} AS mart
LEFT JOIN {{ silver_products }} USING (product_id)
LEFT JOIN categories USING (category_id)
