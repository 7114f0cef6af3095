WITH cells AS (
    SELECT intake_id,
        unnest(['employee_name', 'job_position', 'department', 'address', 'annual_salary'])
            AS column_name,
        unnest([employee_name, job_position, department, address, annual_salary::VARCHAR]) AS cell,
        unnest([100, 100, 100, 1024, NULL]) AS longest
    FROM employee_intake
)
SELECT intake_id, column_name, 'null_value' AS violation, NULL::BIGINT AS measured
FROM cells WHERE cell IS NULL
UNION ALL
SELECT intake_id, column_name, 'too_long', length(cell) FROM cells WHERE length(cell) > longest
UNION ALL
SELECT intake_id, 'employee_id', 'repeated_key', count(*) OVER (PARTITION BY employee_id) AS n
FROM employee_intake WHERE employee_id IS NOT NULL QUALIFY n > 1
