WITH spans AS {{ span_log_scan }},
labelled AS (
    SELECT entry_type, label, arg_max(node, entry_id) AS node FROM trace_map WHERE node IS NOT NULL GROUP BY ALL
),
known AS (SELECT DISTINCT node FROM trace_map WHERE entry_type = 'node'),
touches AS (
    SELECT seq, handler AS node FROM {{ route_match }}
    UNION SELECT seq, unnest(['fetch', 'cors']) FROM spans WHERE kind = 'http'
    UNION SELECT seq, 'auth' FROM spans WHERE kind = 'auth'
    UNION SELECT seq, unnest(['db', 'pg']) FROM spans WHERE kind = 'sql'
    UNION SELECT seq, known.node FROM spans, known WHERE kind = 'img' AND known.node IN ('img_static', 'img_file')
    UNION
    SELECT seq, labelled.node FROM spans JOIN labelled ON entry_type = 'page' AND label = page
    WHERE kind IN ('http', 'img')
    UNION
    SELECT seq, coalesce(labelled.node, known.node)
    FROM (SELECT seq, unnest(tables) AS name FROM spans WHERE kind = 'sql')
    LEFT JOIN labelled ON entry_type = 'node' AND label = name
    LEFT JOIN known ON known.node = 't_' || name
)
SELECT seq, touches.node, trace_id FROM touches JOIN spans USING (seq) WHERE touches.node IS NOT NULL
