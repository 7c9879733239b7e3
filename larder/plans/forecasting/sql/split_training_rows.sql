SELECT *, dense_rank() OVER (ORDER BY order_date DESC) > 6 AS is_training
FROM {{ ml_training_sales }}
WHERE order_date IS NOT NULL AND total_sales IS NOT NULL
