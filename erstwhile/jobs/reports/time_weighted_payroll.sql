WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), months AS (
    SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-10-01', INTERVAL 1 MONTH))
        AS begins
), weighted AS (
    SELECT *, date_diff(
        'microsecond', greatest(valid_from, begins), least(valid_to, begins + INTERVAL 1 MONTH)
    )::HUGEINT AS micros
    FROM versions, months
)
SELECT begins::DATE AS month_start, department,
    sum(micros) / 86400e6 AS person_days,
    sum(micros * (annual_salary * 100)::HUGEINT) / sum(micros) / 100 AS mean_salary
FROM weighted WHERE micros > 0
GROUP BY begins, department
