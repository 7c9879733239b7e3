WITH firsts AS (SELECT trace_id, node, min(seq) AS seq FROM {{ span_nodes }} WHERE trace_id <> '' GROUP BY ALL)
SELECT edge,
       date_trunc('minute', coalesce(ts, TIMESTAMP '2025-06-30 18:00:00')) AS minute_start,
       count(*) AS trace_count,
       coalesce(sum(dur_ms), 0)::DECIMAL(22, 2) AS dur_sum
FROM {{ path_edges }}
JOIN firsts AS a ON a.node = from_node
JOIN firsts AS b ON b.node = to_node AND b.trace_id = a.trace_id
JOIN {{ span_log_scan }} AS completing ON completing.seq = greatest(a.seq, b.seq)
GROUP BY ALL
