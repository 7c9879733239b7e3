SELECT coalesce(nullif(s.trace_id, ''), '_') AS trace_id,
       count(DISTINCT seq) AS step_count,
       count(*) FILTER (status = 'error') > 0 AS has_error,
       list_sort(list_distinct(list(n.node))) AS nodes
FROM {{ span_log_scan }} AS s
LEFT JOIN {{ span_nodes }} AS n USING (seq)
GROUP BY 1
