WITH counts AS (
    SELECT 'bronze' AS layer, table_name, total_rows, unique_keys FROM {{ source_sizes }}
    UNION ALL SELECT 'silver', table_name, row_count, unique_keys FROM {{ silver_sizes }}
)
SELECT *, total_rows - unique_keys AS duplicate_rows, if(total_rows > unique_keys, 'DUP', 'OK') AS verdict FROM counts
