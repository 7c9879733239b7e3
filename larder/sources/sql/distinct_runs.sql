SELECT * REPLACE (timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time)
FROM job_runs
QUALIFY row_number() OVER (PARTITION BY run_id) = 1
