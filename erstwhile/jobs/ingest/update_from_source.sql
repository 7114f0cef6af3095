WITH sound AS (
    SELECT * FROM employee_intake WHERE
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL
), source AS (
    SELECT * FROM sound QUALIFY count(employee_id) OVER (PARTITION BY employee_id) = 1
), updated AS (
    SELECT *, true AS is_current FROM employee ANTI JOIN source USING (employee_id)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false
    FROM employee SEMI JOIN source USING (employee_id)
    UNION ALL
    SELECT employee_id, e.employee_name, s.job_position, s.department, e.address, s.annual_salary,
        TIMESTAMP '2021-11-01', TIMESTAMP '9999-12-31 23:59:59.999', true
    FROM employee e JOIN source s USING (employee_id)
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM updated
