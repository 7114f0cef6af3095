WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), edits AS (
    SELECT v.person_id, v.valid_from, v.valid_to, v.is_current, v.last_edited_by,
        e.person_id IS NOT NULL AS editor_found,
        e.full_name AS editor_name,
        e.is_permitted_to_logon AS editor_could_logon
    FROM versions v
    LEFT JOIN versions e ON e.person_id = v.last_edited_by
        AND e.valid_from <= v.valid_from AND v.valid_from < e.valid_to
    QUALIFY row_number() OVER (
        PARTITION BY v.person_id, v.valid_from, v.is_current
        ORDER BY e.valid_from DESC, e.is_current DESC
    ) = 1
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM edits
