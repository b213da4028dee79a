-- Group keys only in the 2024-03-11 09:55 UTC upload or only in the catalog (DuckDB dialect).
WITH u AS (
    SELECT DISTINCT group_uuid FROM group_uploads
    WHERE upload_time = TIMESTAMPTZ '2024-03-11 09:55:00+00' AND group_uuid IS NOT NULL
),
c AS (SELECT DISTINCT group_uuid FROM group_catalog WHERE group_uuid IS NOT NULL)
SELECT group_uuid, 'upload_only' AS side FROM u WHERE group_uuid NOT IN (SELECT group_uuid FROM c)
UNION ALL
SELECT group_uuid, 'catalog_only' AS side FROM c WHERE group_uuid NOT IN (SELECT group_uuid FROM u)
