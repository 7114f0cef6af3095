WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
), reaching AS (
    SELECT *, max(valid_to) OVER (
        PARTITION BY employee_id, employee_name, job_position, department, address, annual_salary
        ORDER BY valid_from RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS reach
    FROM versions WHERE valid_from < valid_to
), numbered AS (
    SELECT *, count(*) FILTER (reach < valid_from) OVER (
        PARTITION BY employee_id, employee_name, job_position, department, address, annual_salary
        ORDER BY valid_from
    ) AS run
    FROM reaching
), runs AS (
    SELECT employee_id, employee_name, job_position, department, address, annual_salary,
        min(valid_from) AS valid_from, max(valid_to) AS valid_to,
        bool_or(is_current) AS is_current, count(*) AS merged_rows
    FROM numbered
    GROUP BY employee_id, employee_name, job_position, department, address, annual_salary, run
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM runs
