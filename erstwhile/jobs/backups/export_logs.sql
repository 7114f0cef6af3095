WITH usable AS (
    SELECT DISTINCT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), held AS (
    SELECT received_at::DATE AS log_date, copy_only,
        CASE WHEN NOT copy_only OR hour(received_at) < 12 THEN change_seq END AS seq
    FROM usable, (VALUES (true), (false)) kinds (copy_only)
)
SELECT log_date, copy_only, count(seq) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM held GROUP BY log_date, copy_only
