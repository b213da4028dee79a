-- Earliest creator with a principal of every stored object, and its distinct creates (DuckDB dialect).
WITH entries AS (SELECT DISTINCT ON (insertId) * FROM access_log),
creates AS (
    SELECT insertId, timestamp, resource.labels.bucket_name AS bucket,
        CASE WHEN instr(protoPayload.resourceName, '/objects/') > 0
             THEN substr(protoPayload.resourceName, instr(protoPayload.resourceName, '/objects/') + 9) END AS object_name,
        protoPayload.authenticationInfo.principalEmail AS principal
    FROM entries
    WHERE logName LIKE '%data_access' AND resource.type = 'gcs_bucket'
      AND protoPayload.methodName = 'storage.objects.create'
)
SELECT bucket, object_name,
    coalesce(arg_min(principal, (timestamp, principal)) FILTER (WHERE principal IS NOT NULL AND principal <> ''),
             'Unknown user') AS principal,
    count(*) AS creates
FROM creates WHERE bucket IS NOT NULL AND object_name IS NOT NULL
GROUP BY ALL
