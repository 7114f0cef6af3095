WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
)
SELECT date_trunc('minute', changed_at) AS minute_start,
    count(DISTINCT employee_id) AS changed_keys, count(*) AS change_count,
    count(*) FILTER (op = 'D') AS delete_count, min(changed_at) AS first_change_at
FROM usable GROUP BY minute_start
HAVING changed_keys * 25 >= (SELECT count(*) FROM employee)
