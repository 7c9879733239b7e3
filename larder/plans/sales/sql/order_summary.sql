-- The mean is rounded half up in whole millionths, because DuckDB divides decimals as doubles.
SELECT order_date,
       count(*) AS line_count,
       sum(line_total)::DECIMAL(20, 2) AS total_sales,
       ((((sum(line_total) * 2000000)::HUGEINT + sign(sum(line_total)) * count(line_total))
           // (2 * count(line_total)))::DECIMAL(20, 0) * 0.000001)::DECIMAL(14, 6) AS avg_line_value
FROM {{ silver_order_details }}
JOIN {{ silver_orders }} USING (order_id)
GROUP BY ALL
