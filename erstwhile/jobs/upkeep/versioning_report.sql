WITH policies AS (
    SELECT *, TIMESTAMP '2021-11-01' - CASE WHEN retention_period >= 0 THEN CASE retention_unit
        WHEN 'DAY' THEN to_days(retention_period)
        WHEN 'WEEK' THEN to_weeks(retention_period)
        WHEN 'MONTH' THEN to_months(retention_period)
        WHEN 'YEAR' THEN to_years(retention_period)
    END END AS cutoff
    FROM table_catalog WHERE temporal_type = 2 AND table_name IN ('employee', 'people')
), versions (table_name, id, valid_from, valid_to, is_current) AS (
    SELECT 'employee', employee_id, valid_from, valid_to, true FROM employee
    UNION ALL SELECT 'employee', employee_id, valid_from, valid_to, false FROM employee_history
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, true FROM people
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, false FROM people_archive
), counts AS (
    SELECT table_id,
        count(*) FILTER (is_current) AS live_rows,
        count(*) FILTER (NOT is_current) AS closed_rows,
        count(*) FILTER (NOT is_current AND valid_to < cutoff) AS expired_rows
    FROM policies LEFT JOIN versions USING (table_name)
    GROUP BY table_id
)
SELECT t.table_id, t.table_name,
    CASE t.temporal_type WHEN 0 THEN 'plain' WHEN 1 THEN 'history' WHEN 2 THEN 'versioned' END
        AS table_role,
    h.table_schema || '.' || h.table_name AS history_name,
    t.retention_enabled, t.retention_period, t.retention_unit, live_rows, closed_rows, expired_rows
FROM table_catalog t
LEFT JOIN table_catalog h ON h.table_id = t.history_table_id
LEFT JOIN counts c ON c.table_id = t.table_id
