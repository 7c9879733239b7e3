WITH edits AS (
    SELECT employee_id, employee, seq FROM app_events
    WHERE event_type = 'update_employee' AND employee.first_name IS NOT NULL AND employee.last_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) = 1
)
SELECT employee_id, first_name, last_name, title, title_of_courtesy, address, city, country, postal_code, hire_date,
       NULL::BIGINT AS applied_seq
FROM employees ANTI JOIN edits USING (employee_id)
UNION ALL
SELECT employee_id, unnest(employee), hire_date, seq FROM employees JOIN edits USING (employee_id)
