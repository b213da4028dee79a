-- Text cells that the 2024-03-11 09:55 UTC upload clears or first fills (DuckDB dialect).
WITH p AS (
-- include: _upload_pairs
),
cells AS (
    SELECT group_uuid, 'compliance' AS column_name, old_compliance AS previous_value, new_compliance AS new_value FROM p WHERE upload_key IS NOT NULL
    UNION ALL
    SELECT group_uuid, 'prompt' AS column_name, old_prompt AS previous_value, new_prompt AS new_value FROM p WHERE upload_key IS NOT NULL
    UNION ALL
    SELECT group_uuid, 'description' AS column_name, old_description AS previous_value, new_description AS new_value FROM p WHERE upload_key IS NOT NULL
    UNION ALL
    SELECT group_uuid, 'marketing_copy' AS column_name, old_marketing_copy AS previous_value, new_marketing_copy AS new_value FROM p WHERE upload_key IS NOT NULL
)
SELECT * FROM cells WHERE (previous_value IS NULL) <> (new_value IS NULL) AND NOT EXISTS (
    SELECT 1 FROM group_uploads WHERE upload_time = TIMESTAMPTZ '2024-03-11 09:55:00+00' GROUP BY group_uuid HAVING count(*) > 1)
