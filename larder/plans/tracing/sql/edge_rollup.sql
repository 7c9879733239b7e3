WITH windows (window_name, minutes) AS (
    VALUES ('10m', 10), ('1h', 60), ('1d', 1440), ('1w', 7 * 1440), ('1m', 30 * 1440), ('1y', 365 * 1440)
),
totals AS (
    SELECT window_name, edge, sum(trace_count)::BIGINT AS traces, (sum(dur_sum) * 100)::HUGEINT AS hundredths
    FROM {{ edge_minute_buckets }}
    JOIN windows ON minute_start >= TIMESTAMP '2025-06-30 18:00:00' - to_minutes(minutes)
    GROUP BY ALL
)
SELECT window_name, edge, traces AS trace_count,
       (((2 * hundredths + sign(hundredths) * traces) // (2 * traces))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_ms,
       coalesce(
           (ln(traces + 1) - ln(min(traces) OVER w + 1))
               / nullif(ln(max(traces) OVER w + 1) - ln(min(traces) OVER w + 1), 0),
           0
       ) AS heat
FROM totals
WINDOW w AS (PARTITION BY window_name)
