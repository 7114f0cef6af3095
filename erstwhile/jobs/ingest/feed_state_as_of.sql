WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), winners AS (
    SELECT * FROM usable WHERE changed_at <= TIMESTAMP '2021-08-15'
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY changed_at DESC, change_seq DESC
    ) = 1
), ends AS (
    SELECT employee_id, min(changed_at) AS next_at FROM usable
    WHERE changed_at > TIMESTAMP '2021-08-15' GROUP BY employee_id
), state AS (
    SELECT employee_id, employee_name, job_position, department, address, annual_salary,
        changed_at AS valid_from,
        coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
        received_at <= TIMESTAMP '2021-08-15' AS was_known
    FROM winners LEFT JOIN ends USING (employee_id) WHERE op <> 'D'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM state
