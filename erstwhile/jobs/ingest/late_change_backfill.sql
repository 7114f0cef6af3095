WITH valid AS (
    SELECT DISTINCT * FROM employee_changes
    WHERE employee_id IS NOT NULL AND (op = 'D' OR op IN ('I', 'U') AND
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_seq DESC) = 1
), late AS (
    FROM valid c WHERE changed_at < coalesce(
        (SELECT valid_from FROM employee WHERE employee_id = c.employee_id),
        (SELECT max(valid_to) FROM employee_history
         WHERE employee_id = c.employee_id AND year(valid_to) < 9999))
), instants AS (
    SELECT employee_id, unnest([valid_from, valid_to]) AS instant
    FROM (FROM employee UNION ALL FROM employee_history)
    UNION
    SELECT employee_id, changed_at FROM late
), corrected AS (
    SELECT h.* REPLACE (least(valid_to, changed_at) AS valid_to),
        if(changed_at < h.valid_to, 'cut', 'kept') AS origin
    FROM employee_history h
    ASOF LEFT JOIN late c ON c.employee_id = h.employee_id AND valid_from <= changed_at
    WHERE (changed_at = valid_from AND changed_at < h.valid_to) IS NOT TRUE
    UNION ALL
    SELECT c.employee_id, employee_name, job_position, department, address, annual_salary,
        changed_at, instant, 'added'
    FROM late c ASOF JOIN instants i ON i.employee_id = c.employee_id AND changed_at < instant
    WHERE op <> 'D'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM corrected
