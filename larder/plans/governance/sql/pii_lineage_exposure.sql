WITH tagged AS (
    SELECT concat_ws('.', catalog_name, schema_name, table_name) AS name
    FROM (SELECT *, unnest(tags) AS tag FROM catalog_tables)
    WHERE tag.tag_name = 'pii' AND tag.tag_value = 'true'
)
SELECT downstream_table AS table_full_name, hops, upstream_table AS nearest_source
FROM {{ lineage_closure }}
WHERE upstream_table IN (SELECT name FROM tagged) AND downstream_table NOT IN (SELECT name FROM tagged)
QUALIFY row_number() OVER (PARTITION BY downstream_table ORDER BY hops, upstream_table) = 1
