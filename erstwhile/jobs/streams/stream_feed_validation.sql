SELECT DISTINCT change_seq, employee_id, op,
    CASE
        WHEN employee_id IS NULL THEN 'no_key'
        WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
        WHEN op = 'D' THEN 'accepted'
        WHEN employee_name IS NULL OR job_position IS NULL OR department IS NULL
            OR address IS NULL OR annual_salary IS NULL THEN 'null_value'
        WHEN greatest(length(employee_name), length(job_position), length(department)) > 100
            OR length(address) > 1024 THEN 'too_long'
        ELSE 'accepted'
    END AS verdict
FROM employee_changes
