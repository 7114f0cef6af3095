WITH RECURSIVE fulls AS (
    SELECT * FROM backup_sets WHERE kind = 'full'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY to_seq DESC, backup_id DESC) = 1
), starts AS (
    SELECT f.dataset_id, f.backup_id AS full_id, d.backup_id AS diff_id,
        coalesce(d.to_seq, f.to_seq) AS start_seq
    FROM fulls f
    LEFT JOIN backup_sets d
        ON d.kind = 'diff' AND d.dataset_id = f.dataset_id AND d.base_id = f.backup_id
    QUALIFY row_number() OVER (
        PARTITION BY f.dataset_id ORDER BY d.to_seq DESC, d.backup_id DESC
    ) = 1
), logs AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY to_seq, backup_id) AS n
    FROM backup_sets WHERE kind = 'log' AND NOT copy_only
), walk AS (
    SELECT dataset_id, 0::BIGINT AS n, start_seq, start_seq AS pos, NULL::BIGINT AS applied_id
    FROM starts
    UNION ALL
    SELECT w.dataset_id, l.n, w.start_seq,
        CASE WHEN l.from_seq <= w.pos AND w.pos < l.to_seq THEN l.to_seq ELSE w.pos END,
        CASE WHEN l.from_seq <= w.pos AND w.pos < l.to_seq THEN l.backup_id END
    FROM walk w JOIN logs l ON l.dataset_id = w.dataset_id AND l.n = w.n + 1
), ends AS (
    SELECT dataset_id, max(pos) AS restored_seq FROM walk GROUP BY dataset_id
), reached AS (
    SELECT d.dataset_id, restored_seq, b.taken_at AS restored_to, (
        SELECT min(from_seq) FROM logs l
        WHERE l.dataset_id = d.dataset_id AND l.from_seq > restored_seq
    ) AS logs_resume_at
    FROM (SELECT DISTINCT dataset_id FROM backup_sets) d
    LEFT JOIN ends e ON e.dataset_id = d.dataset_id
    LEFT JOIN backup_sets b ON b.dataset_id = d.dataset_id AND b.to_seq = restored_seq
)
SELECT dataset_id, restored_seq, restored_to,
    CASE WHEN restored_seq IS NULL THEN 'no_full' WHEN logs_resume_at IS NOT NULL THEN 'gap' END
        AS problem,
    logs_resume_at,
    date_diff('microsecond', restored_to, TIMESTAMP '2021-11-01') AS exposed_micros
FROM reached
