WITH given AS (
    SELECT *, true AS is_current FROM people UNION ALL SELECT *, false FROM people_archive
), updated AS (
    SELECT * FROM given WHERE (is_current AND is_external_logon_provider) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2021-11-01' AS valid_to), false
    FROM people WHERE is_external_logon_provider
    UNION ALL
    SELECT * REPLACE (
        false AS is_permitted_to_logon, TIMESTAMP '2021-11-01' AS valid_from,
        TIMESTAMP '9999-12-31 23:59:59.999999' AS valid_to
    ), true
    FROM people WHERE is_external_logon_provider
), purged AS (
    FROM updated WHERE is_current OR valid_to >= TIMESTAMP '2016-11-01'
), restored AS (
    SELECT 'full_only' AS plan_name, * FROM given
    UNION ALL
    SELECT 'with_diff', * FROM purged
    UNION ALL
    SELECT 'all_logs', * FROM purged WHERE (is_current AND is_salesperson) IS NOT TRUE
    UNION ALL
    SELECT 'all_logs', * REPLACE (TIMESTAMP '2021-11-02' AS valid_to, false AS is_current)
    FROM (FROM purged WHERE is_current AND is_salesperson)
)
SELECT * REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
)
FROM restored
