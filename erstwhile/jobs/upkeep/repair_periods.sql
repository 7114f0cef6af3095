WITH limited AS (
    SELECT h.*, coalesce(e.valid_from, TIMESTAMP '2021-11-01') AS ends_by
    FROM employee_history h LEFT JOIN employee e USING (employee_id)
), kept AS (
    SELECT * FROM limited WHERE valid_from < valid_to AND valid_from < ends_by
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, valid_from
        ORDER BY valid_to DESC,
            employee_name DESC, job_position DESC, department DESC, address DESC, annual_salary DESC
    ) = 1
), cut AS (
    SELECT *, least(valid_to, ends_by, lead(valid_from) OVER timeline) AS new_end FROM kept
    WINDOW timeline AS (PARTITION BY employee_id ORDER BY valid_from)
), repaired AS (
    SELECT * EXCLUDE (ends_by, new_end) REPLACE (new_end AS valid_to),
        new_end <> cut.valid_to AS was_cut
    FROM cut
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM repaired
