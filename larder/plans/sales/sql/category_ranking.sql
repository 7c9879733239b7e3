SELECT category_name,
       round(sum(exact_total), 2)::DECIMAL(30, 2) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category_name))::INT AS sales_rank
FROM {{ valued_lines }}
JOIN {{ silver_products }} USING (product_id)
JOIN categories USING (category_id)
GROUP BY category_name
