WITH sound AS (
    SELECT * FROM employee_intake WHERE
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL
), entered AS (
    SELECT department, annual_salary, 0 AS opened FROM employee
    UNION ALL
    SELECT department, annual_salary, 1 FROM sound WHERE employee_id IS NULL
), lives AS (
    SELECT *, CASE WHEN department = 'Help Desk' THEN 2 WHEN annual_salary < 30000 THEN 3 ELSE 4 END
        AS closed
    FROM entered
    UNION ALL
    SELECT 'Field Service', annual_salary, 2, if(annual_salary < 30000, 3, 4)
    FROM entered WHERE department = 'Help Desk'
    UNION ALL
    SELECT department, annual_salary, 0, 0 FROM employee_history
)
SELECT step::INT AS step_no, department,
    count(*) FILTER (closed > step) AS current_rows,
    count(*) FILTER (closed <= step) AS history_rows,
    coalesce(sum(annual_salary) FILTER (closed > step), 0)::DECIMAL(38, 2) AS current_salary
FROM range(5) steps (step) JOIN lives ON opened <= step
GROUP BY step, department
