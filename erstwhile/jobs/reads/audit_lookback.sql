WITH versions AS (
    FROM (FROM employee UNION FROM employee_history) WHERE valid_from < valid_to
), answers AS (
    SELECT request_id,
        if(v.employee_id IS NULL, 0, row_number() OVER (
            PARTITION BY request_id
            ORDER BY valid_from DESC, valid_to DESC, employee_name DESC, job_position DESC,
                department DESC, address DESC, annual_salary DESC
        )) AS place,
        r.employee_id, v.* EXCLUDE (employee_id)
    FROM audit_requests r
    LEFT JOIN versions v ON v.employee_id = r.employee_id AND valid_from <= lower_at
    QUALIFY place <= 3
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM answers
