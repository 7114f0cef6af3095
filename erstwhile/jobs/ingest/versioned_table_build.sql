WITH valid AS (
    SELECT DISTINCT * FROM employee_changes
    WHERE employee_id IS NOT NULL AND (op = 'D' OR op IN ('I', 'U') AND
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL)
), counting AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_seq DESC) = 1
), timeline AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS next_at
    FROM counting
), built AS (
    SELECT employee_id, employee_name, job_position, department, address, annual_salary,
        changed_at AS valid_from,
        coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
        next_at IS NULL AS is_current
    FROM timeline WHERE op <> 'D'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM built
