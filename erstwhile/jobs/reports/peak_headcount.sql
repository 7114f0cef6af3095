WITH kept AS (
    SELECT * FROM (SELECT * FROM employee UNION SELECT * FROM employee_history)
    WHERE valid_from < valid_to
), headcounts AS (
    SELECT department, count(DISTINCT employee_id) AS peak_headcount, peak_at
    FROM (SELECT DISTINCT department, valid_from AS peak_at FROM kept) JOIN kept USING (department)
    WHERE valid_from <= peak_at AND peak_at < valid_to
    GROUP BY department, peak_at
)
SELECT * FROM headcounts
QUALIFY row_number() OVER (PARTITION BY department ORDER BY peak_headcount DESC, peak_at) = 1
