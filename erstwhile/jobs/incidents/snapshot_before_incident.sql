WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM versions
WHERE valid_from < TIMESTAMP '2021-10-26 18:53:08.816458'
    AND valid_to >= TIMESTAMP '2021-10-26 18:53:08.816458'
