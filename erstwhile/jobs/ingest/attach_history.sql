WITH versions (table_name, id, valid_from, valid_to, is_current) AS (
    SELECT 'employee', employee_id, valid_from, valid_to, true FROM employee
    UNION ALL SELECT 'employee', employee_id, valid_from, valid_to, false FROM employee_history
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, true FROM people
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, false FROM people_archive
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n FROM versions
), overlapping AS (
    SELECT DISTINCT table_name, id FROM numbered a JOIN numbered b USING (table_name, id)
    WHERE a.n < b.n AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)
), pairs (table_name, open_end) AS (
    VALUES ('employee', TIMESTAMP '9999-12-31 23:59:59.999'),
        ('people', TIMESTAMP '9999-12-31 23:59:59.999999')
), figures AS (
    SELECT p.table_name,
        count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS history_rows,
        count(*) FILTER (
            valid_from >= valid_to OR if(is_current, valid_to <> open_end, valid_to >= open_end)
        ) AS faulty_rows,
        (SELECT count(*) FROM overlapping o WHERE o.table_name = p.table_name) AS overlapping_keys
    FROM pairs p LEFT JOIN versions USING (table_name)
    GROUP BY p.table_name
)
SELECT *, faulty_rows = 0 AND overlapping_keys = 0 AS attached FROM figures
