WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), cut AS (
    SELECT * REPLACE (
        date_trunc('millisecond', valid_from) AS valid_from,
        date_trunc('millisecond', valid_to) AS valid_to
    )
    FROM versions
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM cut
WHERE is_current OR cut.valid_from < cut.valid_to
