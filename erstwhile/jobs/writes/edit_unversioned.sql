WITH edited AS (
    SELECT * REPLACE (
        if(translate(trim(department, ' '), 'DISPATCH', 'dispatch') = 'dispatch',
            'Dispatch', department) AS department,
        least(
            valid_from,
            (SELECT max(h.valid_to) FROM employee_history h WHERE h.employee_id = e.employee_id)
        ) AS valid_from
    ), true AS is_current
    FROM employee e WHERE annual_salary <> 0
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM edited
