SELECT file_date,
       count(*) AS lines_before,
       count(*) FILTER (file_date >= DATE '2025-06-23') AS lines_after,
       file_date < DATE '2025-06-23' AS deleted
FROM span_log
GROUP BY file_date
