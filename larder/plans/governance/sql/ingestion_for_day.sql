SELECT run_id, entry.table_name, entry.row_count, entry.duration_sec, load_date, entry.status
FROM (SELECT run_id, load_date, unnest(loads) AS entry FROM {{ distinct_runs }})
WHERE load_date = DATE '2025-06-30'
ORDER BY entry.table_name NULLS FIRST
