WITH closings AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-07-01', TIMESTAMP '2021-10-01', INTERVAL 1 MONTH))
        AS closing_at
), made AS (
    SELECT *, (employee_name, job_position, department, address, annual_salary) AS content
    FROM closings JOIN employee_changes ON changed_at <= closing_at
    WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), reported AS (
    SELECT DISTINCT ON (closing_at, employee_id) * FROM made WHERE received_at <= closing_at
    ORDER BY changed_at DESC, change_seq DESC
), final AS (
    SELECT DISTINCT ON (closing_at, employee_id) * FROM made
    ORDER BY changed_at DESC, change_seq DESC
)
SELECT closing_at, employee_id,
    CASE WHEN r.op IS NULL THEN 'added' WHEN f.op IS NULL THEN 'removed' ELSE 'changed' END
        AS restatement,
    r.change_seq AS reported_change_seq, r.department AS reported_department,
    r.annual_salary AS reported_annual_salary,
    f.change_seq AS final_change_seq, f.department AS final_department,
    f.annual_salary AS final_annual_salary
FROM (FROM reported WHERE op <> 'D') r
FULL JOIN (FROM final WHERE op <> 'D') f USING (closing_at, employee_id)
WHERE r.content IS DISTINCT FROM f.content
