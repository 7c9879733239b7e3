SELECT * EXCLUDE (load_date) FROM {{ product_mart_by_load }} WHERE load_date = DATE '2025-06-30'
