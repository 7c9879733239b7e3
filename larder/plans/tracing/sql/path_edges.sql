WITH pairs AS (
    SELECT unnest(spine) AS from_node, unnest(spine[2:]) AS to_node FROM trace_map WHERE entry_type = 'path'
    UNION
    SELECT spine[-1], unnest(leaves) FROM trace_map WHERE entry_type = 'path'
)
SELECT *, from_node || '>' || to_node AS edge FROM pairs WHERE edge IS NOT NULL
