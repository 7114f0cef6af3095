WITH versions (table_name, id, valid_from, valid_to, is_current) AS (
    SELECT 'employee', employee_id, valid_from, valid_to, true FROM employee
    UNION ALL SELECT 'employee', employee_id, valid_from, valid_to, false FROM employee_history
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, true FROM people
    UNION ALL SELECT 'people', person_id, valid_from, valid_to, false FROM people_archive
), kept AS (
    SELECT * FROM versions WHERE valid_from < valid_to
), closings AS (
    SELECT c.table_name, c.valid_to AS changed_at, count(*) AS closed_rows,
        count(*) FILTER (s.id IS NULL) AS deleted_rows
    FROM kept c
    LEFT JOIN (SELECT DISTINCT table_name, id, valid_from FROM kept) s
        ON s.table_name = c.table_name AND s.id = c.id AND s.valid_from = c.valid_to
    WHERE NOT c.is_current AND year(c.valid_to) < 9999
    GROUP BY ALL
)
SELECT c.table_name, changed_at, closed_rows, count(*) AS live_rows, deleted_rows
FROM closings c
JOIN kept k ON k.table_name = c.table_name AND valid_from < changed_at AND changed_at <= valid_to
GROUP BY ALL
HAVING closed_rows * 10 >= count(*)
