WITH kept AS (
    SELECT * FROM (SELECT * FROM employee UNION SELECT * FROM employee_history)
    WHERE valid_from < valid_to
), cells AS (
    SELECT o.employee_id, o.valid_to AS changed_at,
        unnest(['employee_name', 'job_position', 'department', 'address', 'annual_salary'])
            AS column_name,
        unnest([o.employee_name, o.job_position, o.department, o.address, o.annual_salary::VARCHAR])
            AS old_value,
        unnest([n.employee_name, n.job_position, n.department, n.address, n.annual_salary::VARCHAR])
            AS new_value
    FROM kept o JOIN kept n ON n.employee_id = o.employee_id AND n.valid_from = o.valid_to
)
SELECT * FROM cells WHERE old_value <> new_value
