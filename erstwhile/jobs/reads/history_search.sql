SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM employee_history
WHERE department IN ('Dispatch', 'Billing', 'Returns & Repairs')
    AND job_position <> 'Clerk'
    AND (annual_salary > 60000 OR TIMESTAMP '2021-05-05 23:39:14.462' IN (valid_from, valid_to))
