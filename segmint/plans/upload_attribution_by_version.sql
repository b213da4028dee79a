-- Uploader of each upload version: latest create with a principal at or before it (DuckDB dialect).
WITH entries AS (SELECT DISTINCT ON (insertId) * FROM access_log),
creates AS (
    SELECT timestamp, resource.labels.bucket_name AS bucket,
        CASE WHEN instr(protoPayload.resourceName, '/objects/') > 0
             THEN substr(protoPayload.resourceName, instr(protoPayload.resourceName, '/objects/') + 9) END AS object_name,
        protoPayload.authenticationInfo.principalEmail AS principal
    FROM entries
    WHERE logName LIKE '%data_access' AND resource.type = 'gcs_bucket'
      AND protoPayload.methodName = 'storage.objects.create'
),
versions AS (SELECT DISTINCT upload_name, upload_time FROM group_uploads)
SELECT v.upload_name, v.upload_time,
    coalesce(arg_min(c.principal, (-epoch_us(c.timestamp), c.principal)), 'Unknown user') AS principal
FROM versions v
LEFT JOIN creates c
  ON c.bucket = 'seg-group-bkt' AND c.object_name = v.upload_name AND c.timestamp <= v.upload_time
 AND c.principal IS NOT NULL AND c.principal <> ''
GROUP BY v.upload_name, v.upload_time
