WITH sound AS (
    SELECT * FROM employee_intake WHERE
        length(employee_name) <= 100 AND length(job_position) <= 100 AND length(department) <= 100
        AND length(address) <= 1024 AND annual_salary IS NOT NULL
), source AS (
    SELECT * EXCLUDE (intake_id, submitted_text) FROM sound WHERE employee_id IS NOT NULL
    QUALIFY intake_id = max(intake_id) OVER (PARTITION BY employee_id)
), changed AS (
    SELECT * FROM source EXCEPT SELECT * EXCLUDE (valid_from, valid_to) FROM employee
), merged AS (
    SELECT *, 'kept' AS merge_action FROM employee ANTI JOIN changed USING (employee_id)
    UNION ALL
    SELECT *, TIMESTAMP '2021-11-01', TIMESTAMP '9999-12-31 23:59:59.999',
        if(employee_id IN (SELECT employee_id FROM employee), 'updated', 'inserted')
    FROM changed
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM merged
