-- Uploads repeating a group key, NULL included (DuckDB dialect).
SELECT upload_name, upload_time, group_uuid, count(*) AS rows,
    count(DISTINCT (upload_name, upload_time, group_uuid, tags, compliance, prompt, description, marketing_copy)) AS distinct_rows
FROM group_uploads GROUP BY upload_name, upload_time, group_uuid
HAVING count(*) > 1
