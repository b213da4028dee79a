-- The catalog after applying every changed cell of the 2024-03-11 09:55 UTC upload (DuckDB dialect).
WITH p AS (
-- include: _upload_pairs
),
ch AS (
    SELECT *,
        upload_key IS NOT NULL AND coalesce(array_to_string(old_tags, ','), '') <> coalesce(array_to_string(new_tags, ','), '') AS c1,
        upload_key IS NOT NULL AND coalesce(old_compliance <> new_compliance, false) AS c2,
        upload_key IS NOT NULL AND coalesce(old_prompt <> new_prompt, false) AS c3,
        upload_key IS NOT NULL AND coalesce(old_description <> new_description, false) AS c4,
        upload_key IS NOT NULL AND coalesce(old_marketing_copy <> new_marketing_copy, false) AS c5
    FROM p
)
SELECT group_uuid,
    CASE WHEN c1 THEN coalesce(new_tags, []::VARCHAR[]) ELSE old_tags END AS tags,
    CASE WHEN c2 THEN new_compliance ELSE old_compliance END AS compliance,
    CASE WHEN c3 THEN new_prompt ELSE old_prompt END AS prompt,
    CASE WHEN c4 THEN new_description ELSE old_description END AS description,
    CASE WHEN c5 THEN new_marketing_copy ELSE old_marketing_copy END AS marketing_copy
FROM ch
