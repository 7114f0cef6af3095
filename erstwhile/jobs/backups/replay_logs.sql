WITH RECURSIVE starts AS (
    SELECT dataset_id, backup_id, to_seq AS start_seq FROM backup_sets WHERE kind = 'full'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY to_seq, backup_id) = 1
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
), logged AS (
    SELECT w.dataset_id, w.start_seq, r.*
    FROM walk w JOIN backup_rows r ON r.backup_id = w.applied_id
), counting AS (
    SELECT dataset_id, r.*, false AS is_pending FROM starts JOIN backup_rows r USING (backup_id)
    UNION ALL
    SELECT * EXCLUDE (start_seq), NOT EXISTS (
        SELECT 1 FROM logged e
        WHERE e.dataset_id = l.dataset_id AND e.txn_id = l.txn_id AND e.op = 'C'
    )
    FROM logged l WHERE seq > start_seq AND NOT EXISTS (
        SELECT 1 FROM logged e
        WHERE e.dataset_id = l.dataset_id AND e.txn_id = l.txn_id AND e.op = 'R'
    )
), winners AS (
    SELECT * FROM counting
    WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, row_key ORDER BY seq DESC, record_id DESC
    ) = 1
), ends AS (
    SELECT dataset_id, max(pos) AS restored_seq FROM walk GROUP BY dataset_id
)
SELECT dataset_id, row_key, payload, restored_seq, is_pending
FROM winners JOIN ends USING (dataset_id) WHERE op <> 'D'
