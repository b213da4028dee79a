-- Stored objects whose latest creator isn't the first one (DuckDB dialect).
WITH creates AS (
    SELECT DISTINCT insertId, timestamp, resource.labels.bucket_name AS bucket,
        substr(protoPayload.resourceName, instr(protoPayload.resourceName, '/objects/') + 9) AS object_name,
        protoPayload.authenticationInfo.principalEmail AS principal
    FROM access_log
    WHERE logName LIKE '%data_access' AND resource.type = 'gcs_bucket' AND protoPayload.methodName = 'storage.objects.create'
      AND instr(protoPayload.resourceName, '/objects/') > 0 AND resource.labels.bucket_name IS NOT NULL
),
owners AS (
    SELECT bucket, object_name, arg_min(principal, (epoch_us(timestamp), principal)) AS first_principal,
        arg_min(principal, (-epoch_us(timestamp), principal)) AS last_principal, count(DISTINCT principal) AS principals
    FROM creates WHERE principal <> '' GROUP BY ALL
)
SELECT * FROM owners WHERE first_principal <> last_principal
