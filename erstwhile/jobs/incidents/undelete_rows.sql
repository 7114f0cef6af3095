WITH last_versions AS (
    SELECT * FROM people_archive ANTI JOIN people USING (person_id)
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY person_id)
)
SELECT * EXCLUDE (valid_from, valid_to),
    '2021-11-01 00:00:00.000000' AS valid_from,
    '9999-12-31 23:59:59.999999' AS valid_to,
    l.valid_to AS deleted_at
FROM last_versions l
WHERE l.valid_to >= TIMESTAMP '2021-10-26 18:53:08.816458' AND year(l.valid_to) < 9999
