WITH policies AS (
    SELECT *, TIMESTAMP '2021-11-01' - CASE WHEN retention_period >= 0 THEN CASE retention_unit
        WHEN 'DAY' THEN to_days(retention_period)
        WHEN 'WEEK' THEN to_weeks(retention_period)
        WHEN 'MONTH' THEN to_months(retention_period)
        WHEN 'YEAR' THEN to_years(retention_period)
    END END AS cutoff
    FROM table_catalog WHERE temporal_type = 2 AND table_name IN ('employee', 'people')
), history (table_name, row_id, valid_from, valid_to) AS (
    SELECT 'employee', employee_id, valid_from, valid_to FROM employee_history
    UNION ALL
    SELECT 'people', person_id, valid_from, valid_to FROM people_archive
), kept AS (
    SELECT table_id, table_name, row_id, valid_from, valid_to
    FROM policies JOIN history USING (table_name)
    WHERE (retention_enabled AND valid_to < cutoff) IS NOT TRUE
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM kept
