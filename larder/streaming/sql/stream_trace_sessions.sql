WITH timed AS (
    SELECT seq, coalesce(nullif(trace_id, ''), '_') AS trace_id, ts, status
    FROM {{ span_log_scan }}
    WHERE ts IS NOT NULL
),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY trace_id ORDER BY ts) AS idle FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (idle > INTERVAL 3 SECOND) OVER (PARTITION BY trace_id ORDER BY ts) AS session FROM gaps
)
SELECT numbered.trace_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT seq) AS step_count,
       count(*) FILTER (status = 'error') > 0 AS has_error,
       list_sort(list_distinct(list(node))) AS nodes
FROM numbered
LEFT JOIN {{ span_nodes }} USING (seq)
GROUP BY numbered.trace_id, session
