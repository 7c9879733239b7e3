SELECT run_id, job_name, status, start_time, end_time FROM {{ distinct_runs }} ORDER BY start_time DESC, run_id LIMIT 10
