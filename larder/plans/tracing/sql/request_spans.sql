SELECT seq, printf('s%03d', coalesce(len(statements), 0) + 1) AS span_id, timezone('UTC', ts) AS ts,
       if(starts_with(path, '/api'), 'http', 'img') AS kind,
       if(kind = 'http', path, 'img_static') AS node,
       if(kind = 'http', coalesce(e.method, ''), NULL) AS method,
       if(kind = 'http', coalesce(e.method, ''), 'GET') || ' ' || path AS detail,
       array_to_string(string_split(rtrim(split_part(coalesce(referer, ''), '?', 1), '/'), '/')[-2:], '/') AS page,
       if(status_code IS NULL OR status_code >= 400, 'error', 'ok') AS status,
       coalesce(TRY_CAST(dur_ms::VARCHAR AS DECIMAL(12, 2)), 0) AS dur_ms
FROM {{ distinct_events }} AS e
WHERE event_type = 'request' AND (starts_with(path, '/api') OR starts_with(path, '/static/img'))
