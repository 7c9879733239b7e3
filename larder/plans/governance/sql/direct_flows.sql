SELECT DISTINCT entry.source_table_full_name AS source_table, entry.target_table_full_name AS target_table
FROM (SELECT unnest(lineage) AS entry FROM job_runs)
WHERE source_table IS NOT NULL AND target_table IS NOT NULL
