WITH marts AS {{ product_mart_by_load }}
SELECT product_id, order_year, order_month,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN min(load_date) = DATE '2025-06-30' THEN 'inserted' ELSE 'deleted' END
           AS change_type,
       min(total_sales) FILTER (load_date = DATE '2025-06-29') AS old_total_sales,
       min(total_sales) FILTER (load_date = DATE '2025-06-30') AS new_total_sales
FROM marts
WHERE load_date IN (DATE '2025-06-29', DATE '2025-06-30')
GROUP BY product_id, order_year, order_month
HAVING count(*) = count(DISTINCT (product_name, total_sales, total_quantity, order_count))
