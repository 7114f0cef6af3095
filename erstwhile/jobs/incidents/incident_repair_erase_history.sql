WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), good AS (
    SELECT * FROM people_archive
    WHERE valid_from < valid_to AND valid_to = TIMESTAMP '2021-10-26 18:53:08.816458'
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY person_id)
), outcomes AS (
    SELECT person_id, if(EXISTS (
        SELECT 1 FROM people_archive a
        WHERE a.person_id = good.person_id AND a.valid_to > good.valid_from
            AND good.valid_to NOT IN (a.valid_from, a.valid_to)
    ), 'blocked', 'repaired') AS verdict
    FROM good SEMI JOIN people USING (person_id)
), repaired AS (
    SELECT v.*, coalesce(verdict, 'untouched') AS outcome
    FROM versions v LEFT JOIN outcomes USING (person_id)
    WHERE verdict IS DISTINCT FROM 'repaired'
        OR NOT is_current AND TIMESTAMP '2021-10-26 18:53:08.816458' NOT IN (valid_from, valid_to)
    UNION ALL
    SELECT good.* REPLACE (TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to), true, verdict
    FROM good JOIN outcomes USING (person_id) WHERE verdict = 'repaired'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM repaired
