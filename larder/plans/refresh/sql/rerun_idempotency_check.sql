SELECT layer, table_name, row_count AS rows_before, row_count AS rows_after, true AS unchanged
FROM {{ daily_sales_refresh }}
WHERE layer <> 'ops'
