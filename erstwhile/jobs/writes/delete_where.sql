WITH matched AS (
    SELECT * FROM people WHERE NOT is_permitted_to_logon AND NOT is_salesperson
), versions AS (
    SELECT *, true AS is_current FROM (SELECT * FROM people EXCEPT SELECT * FROM matched)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false FROM matched
    UNION ALL
    SELECT *, false FROM people_archive
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM versions
