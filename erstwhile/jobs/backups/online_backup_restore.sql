WITH plans (plan_name, ends_at) AS (
    VALUES ('from_full1', TIMESTAMP '2021-09-01'), ('from_full2', TIMESTAMP '2021-09-01'),
        ('with_diff', TIMESTAMP '2021-10-01')
), bounds AS (
    SELECT employee_id, unnest([valid_from, valid_to]) AS bound
    FROM (FROM employee UNION ALL FROM employee_history)
), known AS (
    SELECT employee_id, max(bound) AS bound FROM bounds WHERE year(bound) < 9999 GROUP BY ALL
), usable AS (
    SELECT DISTINCT c.* FROM employee_changes c LEFT JOIN known USING (employee_id)
    WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D') AND (changed_at <= bound) IS NOT TRUE
), dated AS (
    SELECT *, max(greatest(changed_at, received_at))
        OVER (PARTITION BY txn_id, if(txn_id IS NULL, change_seq, 0)) AS committed_at
    FROM usable
), counting AS (
    FROM plans JOIN dated ON committed_at < ends_at
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY plan_name, employee_id, changed_at)
), timeline AS (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY plan_name, employee_id ORDER BY changed_at) AS next_at
    FROM counting
), firsts AS (
    SELECT plan_name, employee_id, min(changed_at) AS first_at FROM counting GROUP BY ALL
), recovered AS (
    SELECT plan_name, employee_id, employee_name, job_position, department, address, annual_salary,
        changed_at AS valid_from,
        coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
        next_at IS NULL AS is_current
    FROM timeline WHERE op <> 'D'
    UNION ALL
    SELECT e.* REPLACE (coalesce(first_at, valid_to) AS valid_to), first_at IS NULL
    FROM (SELECT plan_name, employee.* FROM plans, employee) e
    LEFT JOIN firsts f ON f.plan_name = e.plan_name AND f.employee_id = e.employee_id
    UNION ALL
    SELECT plan_name, employee_history.*, false FROM plans, employee_history
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM recovered
