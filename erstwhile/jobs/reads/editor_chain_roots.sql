WITH RECURSIVE rooted AS (
    SELECT person_id, person_id AS root_id, 0 AS hops FROM people WHERE is_system_user
    UNION ALL
    SELECT p.person_id, r.root_id, r.hops + 1
    FROM rooted r JOIN people p ON p.last_edited_by = r.person_id
    WHERE p.is_system_user IS NOT TRUE
)
SELECT person_id, root_id, hops FROM people LEFT JOIN rooted USING (person_id)
