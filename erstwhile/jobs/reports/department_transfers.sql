WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), placed AS (
    SELECT employee_id, t, department
    FROM versions
    JOIN (VALUES (TIMESTAMP '2020-01-01'), (TIMESTAMP '2021-01-01')) instants (t)
        ON valid_from <= t AND t < valid_to
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, t ORDER BY valid_from DESC, department DESC
    ) = 1
)
SELECT a.department AS from_department, b.department AS to_department, count(*) AS employees
FROM placed a JOIN placed b USING (employee_id)
WHERE a.t < b.t AND a.department <> b.department
GROUP BY ALL
