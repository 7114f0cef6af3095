WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), pairs AS (
    SELECT v.person_id, v.full_name,
        e.person_id AS editor_id, e.full_name AS editor_name, e.email_address AS editor_email,
        greatest(v.valid_from, e.valid_from) AS valid_from,
        least(v.valid_to, e.valid_to) AS valid_to
    FROM versions v JOIN versions e ON e.person_id = v.last_edited_by
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM pairs
WHERE pairs.valid_from < pairs.valid_to
