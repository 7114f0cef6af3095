WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
), trail AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY employee_id ORDER BY valid_to, valid_from) AS version_no
    FROM versions WHERE employee_id IN (SELECT employee_id FROM audit_requests)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM trail
