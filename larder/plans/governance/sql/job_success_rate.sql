SELECT count(*) AS total_runs,
       count(*) FILTER (status = 'SUCCESS') AS success_runs,
       ((2000 * success_runs + total_runs) // nullif(2 * total_runs, 0) * 0.1)::DECIMAL(4, 1) AS success_rate,
       if(success_rate >= 80, 'PASS', 'WARN') AS verdict
FROM {{ distinct_runs }}
WHERE start_time >= TIMESTAMP '2025-06-23'
