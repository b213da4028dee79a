-- Every changed cell of the 2024-03-11 09:55 UTC upload, with its column position (DuckDB dialect).
WITH p AS (
-- include: _upload_pairs
),
cells AS (
    SELECT group_uuid, 1 AS pos, 'tags' AS column_name,
        coalesce(array_to_string(old_tags, ','), '') AS previous_value,
        coalesce(array_to_string(new_tags, ','), '') AS new_value
    FROM p WHERE upload_key IS NOT NULL
    UNION ALL SELECT group_uuid, 2, 'compliance', old_compliance, new_compliance FROM p WHERE upload_key IS NOT NULL
    UNION ALL SELECT group_uuid, 3, 'prompt', old_prompt, new_prompt FROM p WHERE upload_key IS NOT NULL
    UNION ALL SELECT group_uuid, 4, 'description', old_description, new_description FROM p WHERE upload_key IS NOT NULL
    UNION ALL SELECT group_uuid, 5, 'marketing_copy', old_marketing_copy, new_marketing_copy FROM p WHERE upload_key IS NOT NULL
)
SELECT * FROM cells
WHERE previous_value IS NOT NULL AND new_value IS NOT NULL AND previous_value <> new_value
