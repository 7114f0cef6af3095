WITH logged AS (
    SELECT DISTINCT dataset_id, r.* FROM backup_rows r JOIN backup_sets USING (backup_id)
    WHERE kind = 'log' AND NOT copy_only AND txn_id IS NOT NULL
), diffs AS (
    SELECT d.dataset_id, d.backup_id AS diff_id, d.base_id,
        f.to_seq AS base_seq, d.to_seq AS diff_seq
    FROM backup_sets d JOIN backup_sets f ON f.backup_id = d.base_id AND f.kind = 'full'
    WHERE d.kind = 'diff' AND EXISTS (
        SELECT 1 FROM backup_sets l
        WHERE l.dataset_id = d.dataset_id
            AND l.kind = 'log' AND NOT l.copy_only AND l.to_seq > d.to_seq
    )
), counting AS (
    SELECT diff_id, unnest(['diff', 'logs']) AS way, r.*
    FROM diffs JOIN backup_rows r ON backup_id = base_id
    UNION ALL
    SELECT diff_id, 'diff', r.* FROM diffs JOIN backup_rows r ON backup_id = diff_id
    UNION ALL
    SELECT diff_id, 'logs', l.* EXCLUDE (dataset_id)
    FROM diffs JOIN logged l USING (dataset_id)
    WHERE seq > base_seq AND EXISTS (
        SELECT 1 FROM logged e
        WHERE e.dataset_id = l.dataset_id AND e.txn_id = l.txn_id AND e.op = 'C'
            AND e.seq <= diff_seq
    )
), restored AS (
    SELECT * FROM counting
    WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY op <> 'D' AND row_number() OVER (
        PARTITION BY diff_id, way, row_key ORDER BY seq DESC, record_id DESC
    ) = 1
)
SELECT diff_id, row_key,
    CASE
        WHEN l.way IS NULL THEN 'only_with_diff'
        WHEN d.way IS NULL THEN 'only_with_logs'
        ELSE 'payload'
    END AS mismatch,
    d.payload AS diff_payload, l.payload AS log_payload
FROM (SELECT * FROM restored WHERE way = 'diff') d
FULL JOIN (SELECT * FROM restored WHERE way = 'logs') l USING (diff_id, row_key)
WHERE d.way IS NULL OR l.way IS NULL OR d.payload IS DISTINCT FROM l.payload
