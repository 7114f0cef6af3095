WITH given AS (
    SELECT *, true AS is_current FROM employee UNION ALL SELECT *, false FROM employee_history
), serving AS (
    SELECT * REPLACE (
        'Field Service' AS department,
        if(department = 'Help Desk', TIMESTAMP '2021-11-01', valid_from) AS valid_from
    )
    FROM (FROM employee WHERE department IN ('Help Desk', 'Field Service'))
), settled AS (
    FROM given WHERE NOT (is_current AND department IN ('Help Desk', 'Field Service'))
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false
    FROM employee WHERE department = 'Help Desk'
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-03' AS valid_to), false FROM serving
), raised AS (
    SELECT * REPLACE (
        (annual_salary * 1.03)::DECIMAL(19, 4)::VARCHAR AS annual_salary,
        TIMESTAMP '2021-11-03' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999' AS valid_to
    )
    FROM serving
), restored AS (
    SELECT 'full_only' AS plan_name, * REPLACE (annual_salary::VARCHAR AS annual_salary) FROM given
    UNION ALL
    SELECT 'first_log', * REPLACE (annual_salary::DECIMAL(19, 4)::VARCHAR AS annual_salary)
    FROM settled
    UNION ALL
    SELECT 'first_log', *, true FROM raised
    UNION ALL
    SELECT 'with_diff', * REPLACE (NULL AS annual_salary) FROM settled
    UNION ALL
    SELECT 'with_diff', * REPLACE (NULL AS annual_salary, TIMESTAMP '2021-11-05' AS valid_to), false
    FROM raised
    UNION ALL
    SELECT 'with_diff', * REPLACE (
        'Dispatch' AS department, NULL AS annual_salary, TIMESTAMP '2021-11-05' AS valid_from
    ), true
    FROM raised
)
SELECT plan_name, employee_id, employee_name, job_position, department, address,
    annual_salary AS salary_text,
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    is_current
FROM restored
