WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), months AS (
    SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-11-01', INTERVAL 1 MONTH))
        AS begins
), placed AS (
    SELECT *, valid_from <= begins AND begins < valid_to AS alive FROM versions, months
)
SELECT begins::DATE AS month_start, department,
    count(DISTINCT employee_id) FILTER (alive) AS headcount,
    coalesce(sum(annual_salary) FILTER (alive), 0)::DECIMAL(38, 2) AS payroll
FROM placed GROUP BY begins, department
