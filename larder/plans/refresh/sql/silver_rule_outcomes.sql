WITH counts AS (
    SELECT 'null_check_company_name' AS rule_name, 'silver.customers' AS table_name,
           count(*) - count(company_name) AS fail_count
    FROM {{ silver_customers }}
    UNION ALL
    SELECT 'dup_check_order_id', 'silver.orders', count(*) - count(DISTINCT order_id) FROM {{ silver_orders }}
    UNION ALL
    SELECT 'positive_unit_price', 'silver.order_details', count(*) FILTER (unit_price < 0)
    FROM {{ silver_order_details }}
)
SELECT *, 0::BIGINT AS threshold, if(fail_count = 0, 'PASS', 'FAIL') AS result FROM counts
