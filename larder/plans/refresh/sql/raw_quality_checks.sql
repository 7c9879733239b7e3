WITH counts AS (
    SELECT 'null_check_company_name' AS rule_name, 'customers' AS table_name,
           count(*) - count(company_name) AS fail_count
    FROM customers WHERE load_date = DATE '2025-06-30'
    UNION ALL
    SELECT 'dup_check_order_id', 'order_headers', count(*) - count(DISTINCT order_id)
    FROM order_headers WHERE load_date = DATE '2025-06-30'
    UNION ALL
    SELECT 'positive_unit_price', 'order_details', count(*) FILTER (unit_price < 0)
    FROM order_details WHERE load_date = DATE '2025-06-30'
)
SELECT *, 0::BIGINT AS threshold, if(fail_count = 0, 'PASS', 'FAIL') AS result FROM counts
