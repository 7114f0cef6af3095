WITH versions AS (
    SELECT *, true AS is_current FROM employee
    UNION ALL
    SELECT *, false FROM employee_history
), bounds AS (
    SELECT TIMESTAMP '2021-05-05 23:39:14.462' AS c,
        c - INTERVAL 1 DAY AS s, c - INTERVAL 1 MILLISECOND AS b, c + INTERVAL 1 MILLISECOND AS e,
        unnest(['CURRENT', 'ALL', 'AS OF', 'BETWEEN', 'FROM TO', 'CONTAINED IN']) AS query_type
), answers AS (
    SELECT query_type, versions.* EXCLUDE (is_current)
    FROM versions, bounds
    WHERE CASE query_type
        WHEN 'CURRENT' THEN is_current
        WHEN 'ALL' THEN true
        WHEN 'AS OF' THEN valid_from <= b AND valid_to > b
        WHEN 'BETWEEN' THEN valid_from <= c AND valid_to > s
        WHEN 'FROM TO' THEN valid_from < c AND valid_to > s
        ELSE valid_from >= s AND valid_to <= e
    END
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM answers
