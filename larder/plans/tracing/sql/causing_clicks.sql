WITH seen AS {{ distinct_events }}
SELECT r.seq, c.seq AS click_seq, c.trace_id AS click_trace_id
FROM seen AS r
LEFT JOIN (SELECT * FROM seen WHERE event_type IN ('click', 'submit') AND trace_id IS NOT NULL) AS c
  ON c.client_id = r.client_id AND c.ts <= r.ts AND c.ts > r.ts - INTERVAL 2 SECOND
WHERE r.event_type = 'request' AND starts_with(r.path, '/api')
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY c.ts DESC, c.seq DESC) = 1
