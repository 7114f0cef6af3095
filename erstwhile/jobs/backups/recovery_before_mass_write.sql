WITH bounds AS (
    SELECT employee_id, unnest([valid_from, valid_to]) AS bound
    FROM (FROM employee UNION ALL FROM employee_history)
), known AS (
    SELECT employee_id, max(bound) AS bound FROM bounds WHERE year(bound) < 9999 GROUP BY ALL
), usable AS (
    SELECT DISTINCT c.* FROM employee_changes c LEFT JOIN known USING (employee_id)
    WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D') AND (changed_at <= bound) IS NOT TRUE
), logged AS (
    SELECT *, max(greatest(changed_at, received_at)) OVER own AS committed_at,
        count(*) OVER own AS change_count
    FROM usable
    WINDOW own AS (PARTITION BY txn_id, if(txn_id IS NULL, change_seq, 0))
    QUALIFY committed_at < TIMESTAMP '2021-11-01'
), largest AS (
    SELECT committed_at FROM logged WHERE committed_at >= TIMESTAMP '2021-08-01'
    ORDER BY change_count DESC, committed_at LIMIT 1
), counting AS (
    FROM logged WHERE (committed_at >= (FROM largest)) IS NOT TRUE
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY employee_id, changed_at)
), timeline AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS next_at
    FROM counting
), firsts AS (
    SELECT employee_id, min(changed_at) AS first_at FROM counting GROUP BY ALL
), recovered AS (
    SELECT employee_id, employee_name, job_position, department, address, annual_salary,
        changed_at AS valid_from,
        coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
        next_at IS NULL AS is_current
    FROM timeline WHERE op <> 'D'
    UNION ALL
    SELECT e.* REPLACE (coalesce(first_at, valid_to) AS valid_to), first_at IS NULL
    FROM employee e LEFT JOIN firsts f ON f.employee_id = e.employee_id
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM recovered
