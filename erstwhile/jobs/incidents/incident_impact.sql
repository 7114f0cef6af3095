WITH versions AS (
    SELECT * FROM (SELECT * FROM people UNION SELECT * FROM people_archive)
    WHERE valid_from < valid_to
), cells AS (
    SELECT * FROM (
        SELECT person_id, valid_from, valid_to,
            COLUMNS(* EXCLUDE (person_id, valid_from, valid_to))::VARCHAR
        FROM versions
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (person_id, valid_from, valid_to)))
    )
)
SELECT column_name, count(*) AS changed_rows, count(DISTINCT [n.cell]) AS new_values
FROM cells o JOIN cells n USING (person_id, column_name)
WHERE o.valid_to = TIMESTAMP '2021-10-26 18:53:08.816458' AND n.valid_from = o.valid_to
    AND o.cell IS DISTINCT FROM n.cell
GROUP BY column_name
