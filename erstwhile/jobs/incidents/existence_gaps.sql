WITH kept AS (
    SELECT * FROM (SELECT * FROM employee UNION SELECT * FROM employee_history)
    WHERE valid_from < valid_to
), deletes AS (
    SELECT DISTINCT employee_id, valid_to AS deleted_at FROM kept k
    WHERE NOT EXISTS (
        SELECT 1 FROM kept o
        WHERE o.employee_id = k.employee_id
            AND o.valid_from <= k.valid_to AND k.valid_to < o.valid_to
    )
)
SELECT employee_id, deleted_at, min(valid_from) AS reinserted_at,
    epoch_us(min(valid_from)) - epoch_us(deleted_at) AS absent_micros
FROM deletes JOIN kept USING (employee_id)
WHERE valid_from > deleted_at
GROUP BY employee_id, deleted_at
