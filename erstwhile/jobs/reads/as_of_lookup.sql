WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), answers AS (
    SELECT request_id, r.employee_id, v.* EXCLUDE (employee_id),
        v.employee_id IS NOT NULL AS is_found
    FROM audit_requests r
    LEFT JOIN versions v
        ON v.employee_id = r.employee_id AND valid_from <= lower_at AND lower_at < valid_to
    WHERE period_form = 'as_of'
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY valid_from DESC, valid_to DESC,
            employee_name DESC, job_position DESC, department DESC, address DESC, annual_salary DESC
    ) = 1
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM answers
