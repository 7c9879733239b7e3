SELECT order_id, customer_id, order_date, shipped_date, ship_name, company_name AS shipper_name,
       if(shipped_date IS NOT NULL, 'shipped', 'processing') AS status,
       coalesce(sum(exact_total), 0)::DECIMAL(30, 4) AS total
FROM {{ current_order_headers }}
LEFT JOIN suppliers ON supplier_id = ship_via AND is_shipper
LEFT JOIN {{ valued_lines }} USING (order_id)
GROUP BY ALL
