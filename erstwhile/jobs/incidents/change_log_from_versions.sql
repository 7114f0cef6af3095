WITH kept AS (
    SELECT * FROM (SELECT * FROM employee UNION SELECT * FROM employee_history)
    WHERE valid_from < valid_to
)
SELECT employee_id,
    if(EXISTS (
        SELECT 1 FROM kept p WHERE p.employee_id = k.employee_id AND p.valid_to = k.valid_from
    ), 'U', 'I') AS op,
    valid_from AS changed_at, employee_name, job_position, department, address, annual_salary
FROM kept k
UNION ALL BY NAME
SELECT *, 'D' AS op FROM (
    SELECT employee_id, valid_to AS changed_at FROM kept WHERE year(valid_to) < 9999
    EXCEPT
    SELECT employee_id, valid_from FROM kept
)
