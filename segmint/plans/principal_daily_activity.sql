-- Distinct log entries per principal, local (UTC+8) day and method (DuckDB dialect).
WITH entries AS (SELECT DISTINCT ON (insertId) * FROM access_log)
SELECT CASE WHEN protoPayload.authenticationInfo.principalEmail IS NULL
             OR protoPayload.authenticationInfo.principalEmail = '' THEN 'Unknown user'
        ELSE protoPayload.authenticationInfo.principalEmail END AS principal,
    strftime(CAST(timestamp AS TIMESTAMP) + INTERVAL 8 HOUR, '%Y%m%d') AS day,
    protoPayload.methodName AS method,
    count(*) AS entries
FROM entries GROUP BY ALL
