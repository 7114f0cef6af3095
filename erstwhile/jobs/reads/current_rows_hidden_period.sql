WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT 'CURRENT' AS query_type, * EXCLUDE (valid_from, valid_to) FROM employee
UNION ALL
SELECT 'AS OF', * EXCLUDE (valid_from, valid_to, is_current) FROM versions
WHERE valid_from <= TIMESTAMP '2021-05-05 23:54:30.728'
    AND valid_to > TIMESTAMP '2021-05-05 23:54:30.728'
