-- Uploaded group rows with tag list text split into an array (DuckDB dialect).
SELECT upload_name, upload_time, group_uuid,
    string_split(replace(replace(replace(tags, '[', ''), ']', ''), '''', ''), ',') AS tags,
    compliance, prompt, description, marketing_copy
FROM group_uploads
