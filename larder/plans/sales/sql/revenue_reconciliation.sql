SELECT o.order_id IS NOT NULL AS has_order,
       c.customer_id IS NOT NULL AS has_customer,
       p.product_id IS NOT NULL AS has_product,
       g.category_id IS NOT NULL AS has_category,
       count(*) AS line_count,
       sum(line_total)::DECIMAL(30, 2) AS mart_sales,
       round(sum(exact_total), 2)::DECIMAL(30, 2) AS report_sales,
       (mart_sales - report_sales)::DECIMAL(30, 2) AS rounding_gap
FROM {{ valued_lines }} AS d
LEFT JOIN {{ silver_orders }} AS o ON o.order_id = d.order_id
LEFT JOIN {{ silver_customers }} AS c ON c.customer_id = o.customer_id
LEFT JOIN {{ silver_products }} AS p ON p.product_id = d.product_id
LEFT JOIN categories AS g ON g.category_id = p.category_id
GROUP BY 1, 2, 3, 4
