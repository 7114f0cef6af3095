WITH texts AS (
    SELECT intake_id, trim(submitted_text, ' ') AS typed FROM employee_intake
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,7})?)?')
                AND typed[1:4] <> '0000' AND typed[12:13] < '24'
            THEN try_cast(typed[1:26] AS TIMESTAMP)
        END AS at_micros
    FROM texts
)
SELECT intake_id,
    CASE
        WHEN coalesce(typed, '') = '' THEN 'missing' WHEN at_micros IS NULL THEN 'invalid' ELSE 'ok'
    END AS status,
    at_micros,
    CASE WHEN at_micros IS NOT NULL THEN try_cast(typed[1:23] AS TIMESTAMP) END AS at_millis
FROM parsed
