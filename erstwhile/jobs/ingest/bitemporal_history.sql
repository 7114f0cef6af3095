WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), upserts AS (
    SELECT *, (
        SELECT min(received_at) FROM usable o
        WHERE o.employee_id = u.employee_id AND o.changed_at = u.changed_at
            AND o.change_seq > u.change_seq
    ) AS replaced_at
    FROM usable u WHERE op <> 'D'
), ends AS (
    SELECT employee_id, changed_at AS valid_to, min(received_at) AS learned_at
    FROM usable GROUP BY ALL
    UNION ALL
    SELECT employee_id, TIMESTAMP '9999-12-31 23:59:59.999', min(received_at)
    FROM usable GROUP BY ALL
), pairs AS (
    SELECT u.*, valid_to, greatest(received_at, learned_at) AS known_from, least(
        replaced_at,
        min(learned_at) OVER (
            PARTITION BY change_seq ORDER BY valid_to
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        TIMESTAMP '9999-12-31 23:59:59.999'
    ) AS known_to
    FROM upserts u JOIN ends e ON e.employee_id = u.employee_id AND valid_to > changed_at
)
SELECT change_seq, employee_id, employee_name, job_position, department, address, annual_salary,
    strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    strftime(known_from, '%Y-%m-%d %H:%M:%S.%f') AS known_from,
    strftime(known_to, '%Y-%m-%d %H:%M:%S.%f') AS known_to
FROM (FROM pairs WHERE known_from < known_to)
