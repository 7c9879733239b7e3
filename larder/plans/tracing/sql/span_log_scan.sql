WITH objects AS MATERIALIZED (
    SELECT seq, file_date, line FROM span_log WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT seq, file_date,
       line ->> 'trace_id' AS trace_id,
       line ->> 'span_id' AS span_id,
       line ->> 'parent_span_id' AS parent_span_id,
       try_strptime(line ->> 'ts', '%Y-%m-%dT%H:%M:%S.%g') AS ts,
       line ->> 'layer' AS layer,
       line ->> 'node' AS node,
       line ->> 'kind' AS kind,
       line ->> 'detail' AS detail,
       TRY_CAST(line -> 'tables' AS VARCHAR[]) AS tables,
       TRY_CAST(line ->> 'dur_ms' AS DECIMAL(12, 2)) AS dur_ms,
       line ->> 'status' AS status,
       line ->> 'page' AS page,
       line ->> 'method' AS method
FROM objects
