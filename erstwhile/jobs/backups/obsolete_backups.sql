WITH anchors AS (
    SELECT dataset_id, max(to_seq) AS anchor_seq FROM backup_sets
    WHERE kind = 'full' AND NOT copy_only AND taken_at <= TIMESTAMP '2021-10-25'
    GROUP BY dataset_id
), marked AS (
    SELECT b.*, coalesce(to_seq < anchor_seq, false) AND NOT EXISTS (
        SELECT 1 FROM backup_sets d
        WHERE d.kind = 'diff' AND d.dataset_id = b.dataset_id
            AND d.base_id = b.backup_id AND d.to_seq > anchor_seq
    ) AS is_obsolete
    FROM backup_sets b LEFT JOIN anchors USING (dataset_id)
)
SELECT dataset_id, kind, is_obsolete,
    count(DISTINCT backup_id) AS backup_count,
    count(file_id) AS file_count,
    coalesce(sum(file_bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(file_bytes) FILTER (NOT is_compressed), 0)::BIGINT AS uncompressed_bytes
FROM marked LEFT JOIN backup_files USING (backup_id)
GROUP BY dataset_id, kind, is_obsolete
