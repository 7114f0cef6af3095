WITH diffs AS (
    SELECT dataset_id, backup_id AS diff_id, base_id FROM backup_sets d
    WHERE kind = 'diff' AND EXISTS (
        SELECT 1 FROM backup_sets f
        WHERE f.kind = 'full' AND f.backup_id = d.base_id AND f.dataset_id = d.dataset_id
    )
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY to_seq DESC, backup_id DESC) = 1
), counting AS (
    SELECT * FROM diffs JOIN backup_rows ON backup_id IN (diff_id, base_id)
), winners AS (
    SELECT * FROM counting
    WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, row_key ORDER BY seq DESC, record_id DESC
    ) = 1
)
SELECT dataset_id, row_key, payload, diff_id FROM winners WHERE op <> 'D'
