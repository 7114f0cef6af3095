WITH versions AS (
    SELECT *, true AS is_current FROM people
    UNION ALL
    SELECT *, false FROM people_archive
), good AS (
    SELECT * EXCLUDE (is_current) FROM versions
    WHERE valid_from <= TIMESTAMP '2021-01-01' AND valid_to > TIMESTAMP '2021-01-01'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY valid_from DESC, is_current DESC) = 1
), upserts AS (
    SELECT * EXCLUDE (valid_from, valid_to) FROM good
    EXCEPT
    SELECT * EXCLUDE (valid_from, valid_to) FROM people
)
SELECT person_id, if(person_id IN (SELECT person_id FROM people), 'U', 'I') AS op,
    * EXCLUDE (person_id)
FROM upserts
UNION ALL BY NAME
SELECT person_id, 'D' AS op FROM people ANTI JOIN good USING (person_id)
