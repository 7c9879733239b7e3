WITH requests AS (
    SELECT seq, coalesce(method, '') AS method, coalesce(node, '') AS path FROM {{ span_log_scan }} WHERE kind = 'http'
)
SELECT seq, r.method, path, route.node AS handler
FROM requests AS r
LEFT JOIN (SELECT * FROM trace_map WHERE entry_type = 'route' AND node IS NOT NULL) AS route
  ON starts_with(path, label) AND (r.method = '' OR r.method = route.method)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY length(label) DESC, entry_id) = 1
