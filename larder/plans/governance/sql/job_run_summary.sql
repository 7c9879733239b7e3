SELECT start_time::DATE AS run_date, job_name, status, count(*) AS run_count
FROM {{ distinct_runs }}
WHERE start_time >= TIMESTAMP '2025-06-23'
GROUP BY ALL
