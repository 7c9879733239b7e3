SELECT seq, coalesce(user_role, 'staff') AS viewer_role, employee_id, last_name, first_name, title, title_of_courtesy,
       if(user_role = 'admin', strftime(birth_date, '%Y-%m-%d'), '****-**-**') AS birth_date,
       hire_date, address, city, region, postal_code, country,
       if(user_role = 'admin', home_phone, '****') AS home_phone,
       extension, notes
FROM {{ distinct_events }}
JOIN employees USING (employee_id)
WHERE event_type = 'view_employee'
