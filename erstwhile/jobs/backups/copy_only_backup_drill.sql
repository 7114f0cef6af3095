WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), instants AS (
    SELECT unnest([
        '2021-07-01', '2021-09-01', '2021-10-01', '2021-11-01'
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
), steps (plan_name, export_name, stored_since, applied_since, taken_at) AS (
    VALUES ('from_copy', 'full_copy', NULL, NULL, DATE '2021-07-01'),
        ('from_copy', 'log1', DATE '2021-06-15', DATE '2021-07-01', DATE '2021-09-01'),
        ('from_copy', 'log2', DATE '2021-09-01', DATE '2021-09-01', DATE '2021-11-01'),
        ('from_full2', 'full2', NULL, NULL, DATE '2021-10-01'),
        ('from_full2', 'log2', DATE '2021-09-01', DATE '2021-10-01', DATE '2021-11-01')
), sizes AS (
    SELECT steps.*, count(t) AS table_rows,
        coalesce(sum(annual_salary), 0)::DECIMAL(38, 2) AS salary_total
    FROM steps LEFT JOIN states ON t = taken_at GROUP BY ALL
)
SELECT plan_name, export_name,
    if(stored_since IS NULL, table_rows, count(*) FILTER (received_at >= stored_since))
        AS stored_records,
    if(stored_since IS NULL, table_rows, count(*) FILTER (received_at >= applied_since))
        AS applied_records,
    table_rows, salary_total
FROM sizes LEFT JOIN usable ON received_at < taken_at
GROUP BY plan_name, export_name, stored_since, table_rows, salary_total
