SELECT run_id, load_date,
       count(*) AS tables_attempted,
       count(*) FILTER (entry.status = 'SUCCESS') AS tables_loaded,
       coalesce(sum(entry.row_count), 0)::BIGINT AS total_rows
FROM (SELECT run_id, load_date, unnest(loads) AS entry FROM {{ distinct_runs }})
GROUP BY ALL
