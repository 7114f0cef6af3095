WITH sound AS (
    SELECT * FROM employee_intake WHERE
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL
), outcomes AS (
    SELECT intake_id, employee_id,
        CASE
            WHEN intake_id NOT IN (SELECT intake_id FROM sound) THEN 'invalid'
            WHEN employee_id IN (SELECT employee_id FROM employee) THEN 'key_exists'
            WHEN (SELECT count(*) FROM sound s WHERE s.employee_id = i.employee_id) > 1
                THEN 'repeated_key'
            ELSE 'inserted'
        END AS outcome
    FROM employee_intake i WHERE employee_id IS NOT NULL
)
SELECT *,
    CASE WHEN outcome = 'inserted' THEN '2021-11-01 00:00:00.000000' END AS valid_from,
    CASE WHEN outcome = 'inserted' THEN '9999-12-31 23:59:59.999000' END AS valid_to
FROM outcomes
