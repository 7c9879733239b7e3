WITH spans AS (
    SELECT * REPLACE (coalesce(nullif(trace_id, ''), '_') AS trace_id, coalesce(node, '') AS node)
    FROM {{ span_log_scan }}
)
SELECT seq, trace_id,
       row_number() OVER (PARTITION BY trace_id ORDER BY seq) AS step_no,
       CASE kind WHEN 'http' THEN concat_ws(' ', 'HTTP', nullif(method, ''), node, '(' || nullif(page, '') || ')')
                 WHEN 'img' THEN concat_ws(' ', '画像配信', node, '(' || nullif(page, '') || ')')
                 WHEN 'auth' THEN '認証 ' || node
                 WHEN 'sql' THEN 'SQL ' || coalesce(nullif(array_to_string(tables, ', '), ''), node)
                 ELSE coalesce(kind, '') || ' ' || node END AS label,
       status, dur_ms
FROM spans
