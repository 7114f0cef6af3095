WITH logged AS (
    SELECT DISTINCT dataset_id, r.* FROM backup_rows r JOIN backup_sets USING (backup_id)
    WHERE kind = 'log' AND NOT copy_only AND txn_id IS NOT NULL
), transactions AS (
    SELECT dataset_id, txn_id,
        CASE
            WHEN bool_or(op = 'C') THEN 'committed'
            WHEN bool_or(op = 'R') THEN 'rolled_back'
            ELSE 'open'
        END AS outcome,
        count(*) FILTER (op IN ('I', 'U', 'D')) AS change_count,
        count(DISTINCT backup_id) AS log_count, min(seq) AS first_seq, max(seq) AS last_seq
    FROM logged GROUP BY dataset_id, txn_id
)
SELECT *, EXISTS (
    SELECT 1 FROM backup_sets b
    WHERE b.dataset_id = t.dataset_id AND kind IN ('full', 'diff')
        AND first_seq < to_seq AND to_seq < last_seq
) AS spans_snapshot
FROM transactions t
