WITH statements AS (
    SELECT seq, generate_subscripts(statements, 1) AS place, unnest(statements) AS entry
    FROM {{ distinct_events }}
    WHERE event_type = 'request'
),
named AS (
    SELECT *,
           [split_part(trim(mention, '"'), '.', -1) FOR mention IN regexp_extract_all(
               coalesce(entry.sql_text, ''),
               '(?i)\b(?:FROM|JOIN|INTO|UPDATE)[\s\v\x{85}\pZ]+("[^"]+"|[A-Za-z_][\pL\pM\p{Nd}_.]*)',
               1
           )] AS names,
           list_filter(names, lambda name, n: name <> '' AND list_position(names, name) = n) AS tables
    FROM statements
)
SELECT seq, printf('s%03d', place) AS span_id,
       trim(regexp_replace(coalesce(entry.sql_text, ''), '[\s\v\x{85}\pZ]+', ' ', 'g'), ' ') AS detail,
       if(len(tables) > 0, tables, ['不明']) AS tables,
       coalesce(TRY_CAST(entry.dur_ms::VARCHAR AS DECIMAL(12, 2)), 0) AS dur_ms,
       if(entry.failed, 'error', 'ok') AS status
FROM named
