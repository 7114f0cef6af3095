WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY step_no) AS n
    FROM restore_steps LEFT JOIN backup_sets USING (backup_id)
), walk AS (
    SELECT DISTINCT plan_id, 0::BIGINT AS n, NULL::VARCHAR AS status,
        NULL::BIGINT AS ok_before, NULL::BIGINT AS ok_after
    FROM steps
    UNION ALL
    SELECT plan_id, n, verdict, last_ok, CASE WHEN verdict = 'ok' THEN n ELSE last_ok END
    FROM (
        SELECT s.plan_id, s.n, w.ok_after AS last_ok,
            CASE
                WHEN p.with_recovery THEN 'closed'
                WHEN s.kind IS NULL OR s.kind NOT IN ('full', 'diff', 'log') THEN 'missing'
                WHEN (s.kind = 'full') = (p.n IS NOT NULL) THEN 'wrong_base'
                WHEN s.kind = 'diff' AND s.base_id IS DISTINCT FROM p.backup_id THEN 'wrong_base'
                WHEN s.kind = 'log' AND s.dataset_id <> p.dataset_id THEN 'wrong_base'
                WHEN s.kind = 'log' AND s.from_seq > p.to_seq THEN 'gap'
                WHEN s.kind = 'log' AND s.to_seq <= p.to_seq THEN 'stale'
                ELSE 'ok'
            END AS verdict
        FROM walk w
        JOIN steps s ON s.plan_id = w.plan_id AND s.n = w.n + 1
        LEFT JOIN steps p ON p.plan_id = w.plan_id AND p.n = w.ok_after
    )
), applied AS (
    SELECT s.plan_id, s.kind, p.to_seq AS position_before, r.*
    FROM walk w
    JOIN steps s ON s.plan_id = w.plan_id AND s.n = w.n
    LEFT JOIN steps p ON p.plan_id = w.plan_id AND p.n = w.ok_before
    JOIN backup_rows r ON r.backup_id = s.backup_id
    WHERE w.status = 'ok'
), counting AS (
    SELECT * FROM applied a WHERE kind <> 'log' OR seq > position_before AND EXISTS (
        SELECT 1 FROM applied c
        WHERE c.plan_id = a.plan_id AND c.kind = 'log' AND c.op = 'C' AND c.txn_id = a.txn_id
    )
), winners AS (
    SELECT * FROM counting
    WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY plan_id, row_key ORDER BY seq DESC, record_id DESC) = 1
)
SELECT plan_id, row_key, payload FROM winners WHERE op <> 'D'
