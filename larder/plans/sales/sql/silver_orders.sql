SELECT * EXCLUDE (load_date) FROM {{ cleaned_orders_by_load }} WHERE load_date = DATE '2025-06-30'
