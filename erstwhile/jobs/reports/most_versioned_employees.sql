WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
)
SELECT row_number() OVER (ORDER BY count(*) DESC, employee_id)::INT AS place, employee_id,
    count(*) AS version_count, bool_or(is_current) AS is_live,
    (SELECT count(*) FROM versions) AS total_versions
FROM versions GROUP BY employee_id
QUALIFY place <= 10
