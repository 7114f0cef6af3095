WITH versions AS (
    SELECT *, true AS is_current FROM people UNION ALL SELECT *, false FROM people_archive
), saved AS (
    FROM versions WHERE valid_from < TIMESTAMP '2021-10-28'
), newest AS (
    FROM saved
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY valid_from DESC, is_current DESC) = 1
), recovered AS (
    SELECT *, 'backup' AS value_source FROM saved
    UNION ALL
    SELECT v.* REPLACE (n.custom_fields AS custom_fields), if(n.person_id IS NULL, 'lost', 'carried')
    FROM versions v LEFT JOIN newest n ON n.person_id = v.person_id
    WHERE v.valid_from >= TIMESTAMP '2021-10-28'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM recovered
