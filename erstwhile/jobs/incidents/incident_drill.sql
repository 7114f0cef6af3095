WITH persons AS (
    SELECT person_id, p.is_salesperson,
        strftime(p.valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
        count(a.valid_from) AS archived,
        count(*) FILTER (TIMESTAMP '2021-11-02' IN (a.valid_from, a.valid_to)) AS touching
    FROM people p LEFT JOIN people_archive a USING (person_id)
    GROUP BY person_id, p.is_salesperson, p.valid_from
)
SELECT 'start' AS stage, person_id, is_salesperson, valid_from, archived AS history_rows
FROM persons
UNION ALL
SELECT 'damaged', person_id, true, '2021-11-02 00:00:00.000000', archived + 1 FROM persons
UNION ALL
SELECT 'kept', person_id, is_salesperson, '2021-11-03 00:00:00.000000', archived + 2 FROM persons
UNION ALL
SELECT 'erased', person_id, is_salesperson, valid_from, archived - touching FROM persons
