WITH sizes AS (
    SELECT department, x, count(*) FILTER (valid_to < DATE '2019-01-01' + to_months(x::INT)) AS y
    FROM employee_history, range(1, 30) months (x)
    GROUP BY department, x
)
SELECT department, max(y) AS present_rows, regr_slope(y, x) AS rows_per_month,
    regr_intercept(y, x) + 38 * regr_slope(y, x) AS forecast_rows
FROM sizes GROUP BY department
