WITH changes AS (
    SELECT DISTINCT *, date_trunc('month', received_at)::DATE AS load_month,
        coalesce(employee_id IS NOT NULL AND op IN ('I', 'U', 'D'), false) AS is_usable
    FROM employee_changes
), marked AS (
    SELECT *, is_usable AND coalesce(changed_at < max(changed_at) OVER earlier_loads, false) AS late
    FROM changes
    WINDOW earlier_loads AS (
        PARTITION BY employee_id, is_usable ORDER BY load_month
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
), loads AS (
    SELECT load_month,
        count(*) FILTER (is_usable AND NOT late) AS accepted_rows,
        count(*) FILTER (late) AS late_rows,
        count(*) FILTER (NOT is_usable) AS unusable_rows
    FROM marked GROUP BY load_month
), counting AS (
    SELECT l.load_month, employee_id, changed_at, op
    FROM loads l JOIN marked m ON m.load_month <= l.load_month
    WHERE is_usable AND NOT late
    QUALIFY row_number() OVER (
        PARTITION BY l.load_month, employee_id, changed_at
        ORDER BY m.load_month DESC, change_seq DESC
    ) = 1
), placed AS (
    SELECT *, changed_at = max(changed_at) OVER (PARTITION BY load_month, employee_id) AS is_last
    FROM counting
)
SELECT load_month, accepted_rows, late_rows, unusable_rows,
    count(*) FILTER (op <> 'D' AND is_last) AS current_rows,
    count(*) FILTER (op <> 'D' AND NOT is_last) AS history_rows
FROM loads LEFT JOIN placed USING (load_month)
GROUP BY ALL
