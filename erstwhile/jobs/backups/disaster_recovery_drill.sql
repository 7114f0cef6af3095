WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), instants AS (
    SELECT unnest([
        '2021-07-01', '2021-11-01'
    ])::TIMESTAMP AS t
), writes AS (
    SELECT t, NULL AS change_seq, 'I' AS op, employee_id,
        employee_name, job_position, department, address, annual_salary
    FROM instants, employee
    UNION ALL
    SELECT t, change_seq, op, employee_id,
        employee_name, job_position, department, address, annual_salary
    FROM instants JOIN usable ON received_at < t
), states AS (
    SELECT * EXCLUDE (change_seq, op) FROM writes
    QUALIFY row_number() OVER (PARTITION BY t, employee_id ORDER BY change_seq DESC NULLS LAST) = 1
        AND op <> 'D'
), plans (plan_name, t, refused_steps) AS (
    VALUES ('full_only', TIMESTAMP '2021-07-01', 0),
        ('all_logs', TIMESTAMP '2021-11-01', 1),
        ('with_diff', TIMESTAMP '2021-11-01', 2)
)
SELECT plan_name, states.* EXCLUDE (t), refused_steps FROM plans JOIN states USING (t)
