SELECT raw.file_date,
       count(span.seq) AS span_count,
       count(*) FILTER (status = 'error') AS error_count,
       count(*) - count(span.seq) AS damaged_count
FROM span_log AS raw
LEFT JOIN {{ span_log_scan }} AS span ON span.seq = raw.seq
GROUP BY raw.file_date
