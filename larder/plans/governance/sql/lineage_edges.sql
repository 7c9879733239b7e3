SELECT run_id, entry.source_table_full_name, entry.target_table_full_name,
       timezone('UTC', entry.event_time) AS event_time
FROM (SELECT run_id, unnest(lineage) AS entry FROM {{ distinct_runs }})
WHERE starts_with(entry.source_table_full_name, 'trade.') OR starts_with(entry.target_table_full_name, 'trade.')
