WITH RECURSIVE flows AS {{ direct_flows }},
reached (upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT source_table, target_table, 1 FROM flows
    UNION ALL
    SELECT DISTINCT reached.upstream_table, target_table, reached.hops + 1
    FROM reached
    JOIN flows ON source_table = reached.downstream_table
    ANTI JOIN recurring.reached AS known
      ON known.upstream_table = reached.upstream_table AND known.downstream_table = target_table
)
SELECT * FROM reached WHERE upstream_table <> downstream_table
