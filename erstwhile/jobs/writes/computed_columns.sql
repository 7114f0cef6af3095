WITH matched AS (
    SELECT * FROM people WHERE preferred_name IS NULL
), versions AS (
    SELECT *, true AS is_current FROM (SELECT * FROM people EXCEPT SELECT * FROM matched)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false FROM matched
    UNION ALL
    SELECT * REPLACE (
        full_name AS preferred_name,
        TIMESTAMP '2021-11-01' AS valid_from, TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
    ), true FROM matched
    UNION ALL
    SELECT *, false FROM people_archive
), members AS (
    SELECT *, json_extract(if(json_valid(custom_fields), custom_fields, NULL), '$.other_languages')
        AS listed
    FROM versions
), computed AS (
    SELECT person_id, full_name, preferred_name,
        concat(preferred_name, ' ', full_name) AS search_name,
        CASE WHEN json_type(listed) = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
            THEN coalesce(array_to_string(json_extract_string(listed, '$[*]'), ','), '')
        END AS other_languages,
        valid_from, valid_to, is_current
    FROM members
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM computed
