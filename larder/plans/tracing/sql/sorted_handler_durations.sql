SELECT handler,
       count(*) AS span_count,
       count(*) FILTER (status = 'error') AS error_count,
       coalesce(list(dur_ms::DOUBLE ORDER BY dur_ms) FILTER (dur_ms IS NOT NULL), []) AS durations
FROM {{ span_log_scan }}
JOIN {{ route_match }} USING (seq)
GROUP BY handler
