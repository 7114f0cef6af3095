WITH versions AS (
    SELECT * FROM employee UNION SELECT * FROM employee_history
), earlier AS (
    SELECT * EXCLUDE (valid_from, valid_to) FROM versions
    WHERE valid_from <= TIMESTAMP '2020-01-01' AND valid_to > TIMESTAMP '2020-01-01'
), later AS (
    SELECT * EXCLUDE (valid_from, valid_to) FROM versions
    WHERE valid_from <= TIMESTAMP '2021-01-01' AND valid_to > TIMESTAMP '2021-01-01'
)
SELECT employee_id, 'before' AS side,
    if(employee_id IN (SELECT employee_id FROM later), 'changed', 'removed') AS change_type,
    * EXCLUDE (employee_id)
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
UNION ALL
SELECT employee_id, 'after',
    if(employee_id IN (SELECT employee_id FROM earlier), 'changed', 'added'),
    * EXCLUDE (employee_id)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
