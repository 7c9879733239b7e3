WITH timed AS (SELECT seq, trace_id, ts, dur_ms FROM {{ span_log_scan }} WHERE ts IS NOT NULL AND trace_id <> ''),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY trace_id ORDER BY ts) AS idle FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (idle > INTERVAL 120 SECOND) OVER (PARTITION BY trace_id ORDER BY ts) AS session FROM gaps
),
firsts AS (
    SELECT trace_id, session, node, min(seq) AS seq
    FROM numbered JOIN {{ span_nodes }} USING (seq, trace_id)
    GROUP BY ALL
)
SELECT edge,
       date_trunc('minute', ts) AS minute_start,
       count(*) AS trace_count,
       coalesce(sum(dur_ms), 0)::DECIMAL(22, 2) AS dur_sum
FROM {{ path_edges }}
JOIN firsts AS a ON a.node = from_node
JOIN firsts AS b ON b.node = to_node AND b.trace_id = a.trace_id AND b.session = a.session
JOIN timed AS completing ON completing.seq = greatest(a.seq, b.seq)
GROUP BY ALL
