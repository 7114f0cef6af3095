WITH valid AS (
    SELECT DISTINCT * FROM employee_changes
    WHERE employee_id IS NOT NULL AND (op = 'D' OR op IN ('I', 'U') AND
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL)
), last_writes AS (
    SELECT employee_id, max(t) AS written_at FROM (
        SELECT employee_id, valid_from AS t FROM employee
        UNION ALL
        SELECT employee_id, valid_to FROM employee_history WHERE year(valid_to) < 9999
    ) GROUP BY employee_id
), timely AS (
    SELECT valid.* FROM valid LEFT JOIN last_writes USING (employee_id)
    WHERE written_at IS NULL OR changed_at >= written_at
), counting AS (
    SELECT * FROM timely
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
), merged AS (
    SELECT * FROM built
    UNION ALL
    SELECT e.* REPLACE (coalesce(first_at, valid_to) AS valid_to), first_at IS NULL
    FROM employee e
    LEFT JOIN (SELECT employee_id, min(changed_at) AS first_at FROM counting GROUP BY ALL) c
        ON c.employee_id = e.employee_id
    WHERE first_at IS DISTINCT FROM valid_from
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM merged
