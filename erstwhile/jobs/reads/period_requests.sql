WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
), answers AS (
    SELECT request_id, v.* EXCLUDE (is_current)
    FROM audit_requests r JOIN versions v ON v.employee_id = r.employee_id
    WHERE CASE period_form
        WHEN 'between' THEN valid_from <= upper_at AND valid_to > lower_at
        WHEN 'from_to' THEN valid_from < upper_at AND valid_to > lower_at
        WHEN 'contained_in' THEN valid_from >= lower_at AND valid_to <= upper_at
    END
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM answers
