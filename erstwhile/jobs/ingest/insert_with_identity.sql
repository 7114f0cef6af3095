WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), sound AS (
    SELECT * FROM employee_intake WHERE
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL
)
SELECT intake_id,
    (SELECT coalesce(max(employee_id), 0) FROM versions) + row_number() OVER (ORDER BY intake_id)
        AS employee_id,
    employee_name, job_position, department, address, annual_salary,
    '2021-11-01 00:00:00.000000' AS valid_from,
    '9999-12-31 23:59:59.999000' AS valid_to
FROM sound
WHERE sound.employee_id IS NULL
