WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), instants AS (
    SELECT unnest([
        '2021-07-01', '2021-09-01'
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
), pairs AS (
    SELECT TIMESTAMP '2021-09-01' AS diff_at, TIMESTAMP '2021-07-01' AS base_at
), diffs AS (
    SELECT diff_at, base_at, employee_id,
        CASE WHEN b.t IS NULL THEN 'I' WHEN n.t IS NULL THEN 'D' ELSE 'U' END AS op,
        n.employee_name, n.job_position, n.department, n.address, n.annual_salary
    FROM (SELECT * FROM pairs JOIN states ON t = diff_at) n
    FULL JOIN (SELECT * FROM pairs JOIN states ON t = base_at) b
        USING (diff_at, base_at, employee_id)
    WHERE b.t IS NULL OR n.t IS NULL
        OR (n.employee_name, n.job_position, n.department, n.address, n.annual_salary)
        IS DISTINCT FROM (b.employee_name, b.job_position, b.department, b.address, b.annual_salary)
)
SELECT 'full' AS export_name, NULL::BIGINT AS change_seq, 'I' AS op, * EXCLUDE (t)
FROM states WHERE t = TIMESTAMP '2021-07-01'
UNION ALL BY NAME
SELECT 'diff' AS export_name, * EXCLUDE (diff_at, base_at) FROM diffs
UNION ALL BY NAME
SELECT if(received_at < TIMESTAMP '2021-09-01', 'log2', 'log3') AS export_name,
    * EXCLUDE (changed_at, received_at, txn_id)
FROM usable WHERE received_at >= TIMESTAMP '2021-07-01' AND received_at < TIMESTAMP '2021-11-01'
