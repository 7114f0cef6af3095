WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), good AS (
    SELECT * EXCLUDE (is_current) FROM versions
    WHERE valid_from <= TIMESTAMP '2021-10-26 18:53:08.816457'
        AND valid_to > TIMESTAMP '2021-10-26 18:53:08.816457'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY valid_from DESC, is_current DESC) = 1
), rewound AS (
    SELECT * REPLACE (TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to), true AS is_current
    FROM good
    UNION ALL
    SELECT *, false FROM people_archive
    WHERE greatest(valid_from, valid_to) <= TIMESTAMP '2021-10-26 18:53:08.816457'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM rewound
