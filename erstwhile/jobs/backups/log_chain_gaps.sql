WITH spans AS (
    SELECT dataset_id, min(to_seq) FILTER (kind = 'full') AS first_seq, max(to_seq) AS last_seq
    FROM backup_sets GROUP BY dataset_id
), logs AS (
    SELECT * FROM backup_sets WHERE kind = 'log' AND from_seq < to_seq
), edges AS (
    SELECT dataset_id, first_seq AS gap_from FROM spans UNION SELECT dataset_id, to_seq FROM logs
), gaps AS (
    SELECT dataset_id, gap_from, least(last_seq, (
        SELECT min(from_seq) FROM logs l WHERE l.dataset_id = e.dataset_id AND from_seq > gap_from
    )) AS gap_to
    FROM edges e JOIN spans USING (dataset_id)
    WHERE first_seq <= gap_from AND gap_from < last_seq AND NOT EXISTS (
        SELECT 1 FROM logs l
        WHERE l.dataset_id = e.dataset_id AND from_seq <= gap_from AND gap_from < to_seq
    )
)
SELECT *, (
    SELECT backup_id FROM backup_sets b
    WHERE b.dataset_id = g.dataset_id AND kind IN ('full', 'diff') AND to_seq >= gap_to
    ORDER BY to_seq, backup_id LIMIT 1
) AS resume_backup_id
FROM gaps g
