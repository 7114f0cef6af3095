WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), writes AS (
    SELECT * EXCLUDE (valid_from, valid_to), valid_from AS updated_at, 'I' AS op FROM employee
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at, txn_id), changed_at AS updated_at FROM usable
)
SELECT * EXCLUDE (op) FROM writes
QUALIFY op <> 'D' AND row_number() OVER (
    PARTITION BY employee_id ORDER BY updated_at DESC, change_seq DESC NULLS LAST
) = 1
