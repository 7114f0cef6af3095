WITH credited AS (
    SELECT * REPLACE (if(c_mktsegment = 'BUILDING', c_acctbal + 100, c_acctbal) AS c_acctbal),
        if(c_mktsegment = 'BUILDING', TIMESTAMP '2024-02-01', TIMESTAMP '2024-01-01') AS valid_from
    FROM customer
), versions AS (
    SELECT *,
        if(c_acctbal < 0, TIMESTAMP '2024-03-01', TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
        (c_acctbal < 0) IS NOT TRUE AS is_current
    FROM credited
    UNION ALL
    SELECT *, TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', false
    FROM customer WHERE c_mktsegment = 'BUILDING'
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM versions
