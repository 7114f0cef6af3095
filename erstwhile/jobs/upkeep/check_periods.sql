WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n FROM versions
), violations AS (
    SELECT employee_id, valid_from, valid_to, 'empty' AS violation
    FROM versions WHERE valid_from = valid_to
    UNION
    SELECT employee_id, valid_from, valid_to, 'backwards' FROM versions WHERE valid_from > valid_to
    UNION
    SELECT employee_id, valid_from, valid_to, 'open_history'
    FROM employee_history WHERE valid_to >= TIMESTAMP '9999-12-31 23:59:59.999'
    UNION
    SELECT employee_id, valid_from, valid_to, 'closed_current'
    FROM employee WHERE valid_to <> TIMESTAMP '9999-12-31 23:59:59.999'
    UNION
    SELECT employee_id, v.valid_from, v.valid_to, 'overlap'
    FROM numbered v JOIN numbered o USING (employee_id)
    WHERE o.n <> v.n AND v.valid_from < v.valid_to AND o.valid_to > v.valid_from
        AND (o.valid_from, o.valid_to) <= (v.valid_from, v.valid_to)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM violations
