WITH logged AS (
    SELECT DISTINCT dataset_id, r.* FROM backup_rows r JOIN backup_sets USING (backup_id)
    WHERE kind = 'log' AND NOT copy_only AND txn_id IS NOT NULL
), commits AS (
    SELECT dataset_id, txn_id, min(seq) AS commit_seq FROM logged WHERE op = 'C' GROUP BY ALL
)
SELECT record_id, dataset_id, txn_id, seq, op, row_key, payload, commit_seq
FROM logged JOIN commits USING (dataset_id, txn_id)
WHERE op IN ('I', 'U', 'D')
