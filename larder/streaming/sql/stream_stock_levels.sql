SELECT product_id,
       coalesce(arg_max(stock_after, seq), min(p.units_in_stock)) AS units_in_stock,
       count(stock_after) AS applied_count,
       count(*) - count(stock_after) AS rejected_count,
       max(seq) AS last_seq
FROM {{ adjust_stock }}
JOIN {{ current_products }} AS p USING (product_id)
GROUP BY product_id
