-- One typed row per distinct log entry (DuckDB dialect).
SELECT DISTINCT ON (insertId) insertId, timestamp, receiveTimestamp, logName,
    resource.labels.bucket_name AS bucket,
    CASE WHEN instr(protoPayload.resourceName, '/objects/') > 0
         THEN substr(protoPayload.resourceName, instr(protoPayload.resourceName, '/objects/') + 9) END AS object_name,
    protoPayload.methodName AS method,
    protoPayload.authenticationInfo.principalEmail AS principal
FROM access_log
