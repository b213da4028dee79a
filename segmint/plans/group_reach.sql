-- Per catalog group on 2024-03-15: customers sharing a tag, customers won, ratio (DuckDB dialect).
WITH o AS (
    SELECT * FROM (
-- include: _overlaps
    ) WHERE exec_date = '20240315'
),
a AS (
    SELECT * FROM (
-- include: _assignments
    ) WHERE exec_date = '20240315'
),
ids AS (SELECT DISTINCT group_uuid FROM group_catalog),
reach AS (SELECT group_uuid, count(*) AS reach FROM o GROUP BY ALL),
won AS (SELECT group_uuid, count(*) AS assigned FROM a GROUP BY ALL)
SELECT '20240315' AS exec_date, i.group_uuid,
    CAST(coalesce(r.reach, 0) AS BIGINT) AS reach, CAST(coalesce(w.assigned, 0) AS BIGINT) AS assigned,
    CASE WHEN coalesce(r.reach, 0) > 0 THEN CAST(coalesce(w.assigned, 0) AS DOUBLE) / r.reach END AS share
FROM ids i
LEFT JOIN reach r ON r.group_uuid IS NOT DISTINCT FROM i.group_uuid
LEFT JOIN won w ON w.group_uuid IS NOT DISTINCT FROM i.group_uuid
