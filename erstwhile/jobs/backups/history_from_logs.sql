WITH RECURSIVE starts AS (
    SELECT dataset_id, backup_id, taken_at, to_seq AS start_seq FROM backup_sets WHERE kind = 'full'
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
), commits AS (
    SELECT dataset_id, txn_id, min(logged_at) AS committed_at FROM logged WHERE op = 'C' GROUP BY ALL
), writes AS (
    SELECT dataset_id, taken_at AS valid_from, r.* FROM starts JOIN backup_rows r USING (backup_id)
    UNION ALL BY NAME
    SELECT committed_at AS valid_from, l.*
    FROM logged l JOIN commits USING (dataset_id, txn_id) WHERE seq > start_seq
), counting AS (
    SELECT * FROM writes WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, row_key, valid_from ORDER BY seq DESC, record_id DESC
    ) = 1
), timeline AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dataset_id, row_key ORDER BY valid_from) AS next_at
    FROM counting
), versions AS (
    SELECT dataset_id, row_key, payload, txn_id, valid_from,
        coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to,
        next_at IS NULL AS is_current
    FROM timeline WHERE op <> 'D'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM versions
