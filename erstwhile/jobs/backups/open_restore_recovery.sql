WITH bounds AS (
    SELECT employee_id, unnest([valid_from, valid_to]) AS bound
    FROM (FROM employee UNION ALL FROM employee_history)
), known AS (
    SELECT employee_id, max(bound) AS bound FROM bounds WHERE year(bound) < 9999 GROUP BY ALL
), usable AS (
    SELECT DISTINCT c.* FROM employee_changes c LEFT JOIN known USING (employee_id)
    WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D') AND (changed_at <= bound) IS NOT TRUE
), timely AS (
    FROM usable QUALIFY TIMESTAMP '2021-10-29' > max(greatest(changed_at, received_at))
        OVER (PARTITION BY txn_id, if(txn_id IS NULL, change_seq, 0))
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
