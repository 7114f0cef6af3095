WITH matched AS (
    SELECT * FROM employee WHERE department = 'Dispatch' AND annual_salary < 50000
), versions AS (
    SELECT *, true AS is_current FROM (SELECT * FROM employee EXCEPT SELECT * FROM matched)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false FROM matched
    UNION ALL
    SELECT * REPLACE (
        'Fleet' AS department, (annual_salary + 1500)::DECIMAL(10, 2) AS annual_salary,
        TIMESTAMP '2021-11-01' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999' AS valid_to
    ), true FROM matched
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM versions
