WITH good AS (
    SELECT * FROM people_archive
    WHERE valid_from < valid_to AND valid_to = TIMESTAMP '2021-10-26 18:53:08.816458'
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY person_id)
), damaged AS (
    SELECT p.* REPLACE (
        g.is_employee AS is_employee,
        TIMESTAMP '2021-11-01' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
    )
    FROM people p JOIN good g USING (person_id)
    WHERE p.is_employee AND g.is_employee IS NOT TRUE
), repaired AS (
    SELECT *, true AS was_repaired FROM damaged
    UNION ALL
    SELECT *, false FROM people ANTI JOIN damaged USING (person_id)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM repaired
