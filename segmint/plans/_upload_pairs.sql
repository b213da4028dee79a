-- Catalog rows joined to the parsed rows of the 2024-03-11 09:55 UTC upload (DuckDB dialect).
SELECT c.group_uuid,
    c.tags AS old_tags, c.compliance AS old_compliance, c.prompt AS old_prompt,
    c.description AS old_description, c.marketing_copy AS old_marketing_copy,
    u.tags AS new_tags, u.compliance AS new_compliance, u.prompt AS new_prompt,
    u.description AS new_description, u.marketing_copy AS new_marketing_copy,
    u.group_uuid AS upload_key
FROM group_catalog c
LEFT JOIN (
    SELECT group_uuid, string_split(replace(replace(replace(tags, '[', ''), ']', ''), '''', ''), ',') AS tags,
        compliance, prompt, description, marketing_copy
    FROM group_uploads WHERE upload_time = TIMESTAMPTZ '2024-03-11 09:55:00+00'
) u ON c.group_uuid = u.group_uuid
