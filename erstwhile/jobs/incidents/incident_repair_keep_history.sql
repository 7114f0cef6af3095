WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), good AS (
    SELECT * EXCLUDE (is_current) FROM versions
    WHERE valid_from < TIMESTAMP '2021-10-26 18:53:08.816458'
        AND valid_to >= TIMESTAMP '2021-10-26 18:53:08.816458'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY valid_from DESC, is_current DESC) = 1
), repaired AS (
    SELECT *, true AS is_current FROM people ANTI JOIN good USING (person_id)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false
    FROM people SEMI JOIN good USING (person_id)
    UNION ALL
    SELECT * REPLACE (
        TIMESTAMP '2021-11-01' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
    ), true FROM good SEMI JOIN people USING (person_id)
    UNION ALL
    SELECT *, false FROM people_archive
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM repaired
