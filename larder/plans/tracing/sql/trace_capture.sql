WITH spans AS (
    SELECT seq, kind, status, dur_ms FROM {{ request_spans }}
    UNION ALL SELECT seq, 'sql', status, dur_ms FROM {{ sql_spans }}
)
SELECT timezone('UTC', ts)::DATE AS file_date, kind,
       count(*) AS span_count,
       count(*) FILTER (status = 'error') AS error_count,
       count(DISTINCT click_trace_id) + count(DISTINCT seq) FILTER (click_trace_id IS NULL) AS trace_count,
       sum(spans.dur_ms)::DECIMAL(22, 2) AS dur_sum
FROM spans
JOIN {{ distinct_events }} USING (seq)
LEFT JOIN {{ causing_clicks }} USING (seq)
GROUP BY ALL
