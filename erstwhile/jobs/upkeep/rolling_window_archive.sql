WITH placed AS (
    SELECT *, 'current' AS placement FROM employee WHERE valid_from >= TIMESTAMP '2021-02-01'
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), 'moved'
    FROM employee WHERE valid_from < TIMESTAMP '2021-02-01'
    UNION ALL
    SELECT *, 'history' FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM placed
