SELECT order_id, company_name, order_date, total
FROM {{ order_history }}
LEFT JOIN {{ current_customers }} USING (customer_id)
ORDER BY order_id DESC
LIMIT 10
