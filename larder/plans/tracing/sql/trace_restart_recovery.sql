WITH kept AS (SELECT * FROM span_log WHERE file_date >= DATE '2025-06-23')
SELECT * FROM (WITH span_log AS (SELECT * FROM kept) SELECT * FROM {{ edge_minute_buckets }})
