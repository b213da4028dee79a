-- Catalog tags that are empty, unknown, or held by no customer on 2024-03-15 (DuckDB dialect).
WITH snapshot AS (
-- include: customer_tags
),
held AS (SELECT * FROM (SELECT DISTINCT unnest(tags) AS tag FROM snapshot WHERE exec_date = '20240315') WHERE tag IS NOT NULL),
known AS (SELECT DISTINCT tag_name AS tag FROM tag_rules WHERE enabled AND threshold IS NOT NULL AND tag_name IS NOT NULL),
elems AS (
    SELECT DISTINCT group_uuid,
        regexp_replace(t, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS tag
    FROM (SELECT group_uuid, unnest(tags) AS t FROM group_catalog) WHERE t IS NOT NULL
)
SELECT '20240315' AS exec_date, e.group_uuid, e.tag,
    CASE WHEN e.tag = '' THEN 'empty'
         WHEN e.tag NOT IN (SELECT tag FROM known) THEN 'unknown'
         ELSE 'unused' END AS reason
FROM elems e
WHERE e.tag = '' OR e.tag NOT IN (SELECT tag FROM known) OR e.tag NOT IN (SELECT tag FROM held)
